from fareloom.cli import run_job
from fareloom.llm.commands import build_corpus_parser

if __name__ == "__main__":
    run_job(build_corpus_parser().parse_args())
