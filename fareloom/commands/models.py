"""Commands for training models on prepared trips and running batch inference."""

from argparse import Namespace

from pyspark.sql import SparkSession

from fareloom.commands.options import (
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    PREPARED_TRIPS_OPTION,
    command,
    option,
    read_prepared_trips,
    required,
)
from fareloom.models.demand_forecast import forecast_pickups
from fareloom.models.features import split_by_date
from fareloom.models.quotes import QuoteModel, learn_durations, learn_fares
from fareloom.models.tipping import TippingModel
from fareloom.period import parse_day
from fareloom.sources.folders import (
    require_uncommitted,
    validate_no_path_overlap,
    write_output,
)

_TRAINERS = {
    "fare": learn_fares,
    "duration": learn_durations,
    "tipping": TippingModel.learn,
}

_MODEL_OPTION = required("--model", "a folder that the job learn wrote")


@command(
    option("name", "what to learn", choices=_TRAINERS),
    PREPARED_TRIPS_OPTION,
    option(
        "--before",
        "hold back the trips from this day on",
        type=parse_day,
        metavar="YYYY-MM-DD",
    ),
    OUTPUT_OPTION,
)
def learn(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it to a new directory."""
    require_uncommitted(spark, args.output)
    trips_df = read_prepared_trips(spark, args)
    _TRAINERS[args.name](
        split_by_date(trips_df, args.before)[0] if args.before else trips_df
    ).save(spark, args.output)


@command(
    _MODEL_OPTION,
    PREPARED_TRIPS_OPTION,
    option("--column", "the name of the estimate", default="quote"),
    OUTPUT_OPTION,
)
def quote(spark: SparkSession, args: Namespace) -> None:
    """Write trips with the total amount or duration predicted by a saved model."""
    validate_no_path_overlap(spark, [args.model], [args.output])
    write_output(
        QuoteModel.load(spark, args.model).quote(
            read_prepared_trips(spark, args), args.column
        ),
        args.output,
    )


@command(_MODEL_OPTION, PREPARED_TRIPS_OPTION, OUTPUT_OPTION)
def estimate_tipping(spark: SparkSession, args: Namespace) -> None:
    """Write trips with the tip probability predicted by a saved model."""
    validate_no_path_overlap(spark, [args.model], [args.output])
    write_output(
        TippingModel.load(spark, args.model).estimate(read_prepared_trips(spark, args)),
        args.output,
    )


@command(
    PREPARED_TRIPS_OPTION,
    *PERIOD_OPTIONS,
    required(
        "--forecast-from",
        "the period's earlier days are the history",
        type=parse_day,
        metavar="YYYY-MM-DD",
    ),
    OUTPUT_OPTION,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Write hourly pickup forecasts per location for the last days of a period."""
    write_output(
        forecast_pickups(
            read_prepared_trips(spark, args), args.period, args.forecast_from
        ),
        args.output,
    )


COMMANDS = (learn, quote, estimate_tipping, forecast)
