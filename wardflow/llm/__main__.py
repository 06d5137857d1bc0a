"""CLI entry point for the corpus jobs: `python -m wardflow.llm JOB --data-dir FOLDER`."""

from argparse import ArgumentParser

from wardflow.cli import discover_batch_jobs, run_command
from wardflow.llm import jobs

if __name__ == "__main__":
    parser = ArgumentParser(
        "wardflow.llm", description="Training data for language models, on PySpark."
    )
    run_command(parser, discover_batch_jobs([jobs]).values())
