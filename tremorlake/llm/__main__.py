"""Command-line entry point for the corpus jobs: ``python -m tremorlake.llm``."""

from tremorlake.cli import build_parser, main
from tremorlake.llm import commands

PARSER = build_parser("tremorlake.llm", commands.__doc__, [commands])

if __name__ == "__main__":
    main(parser=PARSER)
