"""CLI entry point: ``python -m mixlens.llm JOB INPUT_ROOT OUTPUT_ROOT [--option value ...]``."""

from mixlens import cli
from mixlens.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
