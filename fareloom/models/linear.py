"""Linear models fitted with MLlib and scored with plain column expressions.

A fitted model is a small set of named coefficients that can be stored as JSON. Scoring needs no feature vectors, so it
stays inside the scan's whole-stage codegen.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, Predictor
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    try_element_at,
)

from fareloom.functions.numbers import sum_columns


def _category_key(columns: Sequence[str]) -> Column:
    """Concatenate columns into a composite string key, encoding nulls as empty strings."""
    return concat_ws(
        "|", lit(""), *(coalesce(col(name).cast("string"), lit("")) for name in columns)
    )


@dataclass(frozen=True)
class Term:
    """A coefficient for each category of ``columns``, optionally multiplied by the numeric column ``times``."""

    columns: Sequence[str]
    times: str | None
    effects: Mapping[str, float]

    def value(self) -> Column:
        """Return this term's contribution to the prediction. Categories not seen in training contribute 0."""
        effects = from_json(lit(json.dumps(self.effects)), "map<string,double>")
        effect = coalesce(
            try_element_at(effects, _category_key(self.columns)), lit(0.0)
        )
        return effect * col(self.times) if self.times else effect


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, numeric feature weights and categorical terms."""

    intercept: float
    weights: Mapping[str, float]
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        estimator: Predictor,
        categoricals: Mapping[str, Sequence[str]],
        numeric_cols: Sequence[str] = (),
        interactions: Sequence[tuple[str, str]] = (),
    ) -> LinearModel:
        """Fit coefficients for numeric features, categorical features and (categorical, numeric) ``interactions``.

        Each categorical feature combines low-cardinality columns, such as those from the lookup table. Empty input
        gives a model that always predicts 0.
        """
        if df.isEmpty():
            return cls(0.0, {}, [])
        indexed = [f"{name}_index" for name in categoricals]
        one_hot = [f"{name}_flags" for name in categoricals]
        interaction_cols = [
            f"{name}_times_{numeric_col}" for name, numeric_col in interactions
        ]
        pipeline = Pipeline(
            stages=[
                # OneHotEncoder drops the last index. Reserving it for unseen values preserves all real categories.
                StringIndexer(
                    inputCols=list(categoricals),
                    outputCols=indexed,
                    handleInvalid="keep",
                    stringOrderType="alphabetAsc",
                ),
                OneHotEncoder(inputCols=indexed, outputCols=one_hot),
                *(
                    Interaction(
                        inputCols=[f"{name}_flags", numeric_col], outputCol=output_col
                    )
                    for (name, numeric_col), output_col in zip(
                        interactions, interaction_cols
                    )
                ),
                VectorAssembler(
                    inputCols=[*numeric_cols, *one_hot, *interaction_cols],
                    outputCol="features",
                ),
                estimator,
            ]
        )
        model = pipeline.fit(
            df.withColumns(
                {name: _category_key(columns) for name, columns in categoricals.items()}
            )
        )
        indexer = model.stages[0]
        regression = model.stages[-1]
        labels = dict(zip(categoricals, indexer.labelsArray))
        coefficients = iter(regression.coefficients.toArray().tolist())
        weights = dict(zip(numeric_cols, coefficients))
        terms = [
            Term(categoricals[name], numeric_col, dict(zip(labels[name], coefficients)))
            for name, numeric_col in [
                *((name, None) for name in categoricals),
                *interactions,
            ]
        ]
        return cls(regression.intercept, weights, terms)

    @classmethod
    def from_note(cls, metadata: dict) -> LinearModel:
        return cls(
            metadata["intercept"],
            metadata["weights"],
            [Term(**term) for term in metadata["terms"]],
        )

    def as_note(self) -> dict:
        return asdict(self)

    def value(self) -> Column:
        numeric_terms = (col(name) * weight for name, weight in self.weights.items())
        return sum_columns(
            [
                lit(self.intercept),
                *numeric_terms,
                *(term.value() for term in self.terms),
            ]
        )
