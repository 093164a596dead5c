"""CLI entry point for the corpus jobs."""

from reelrank import cli
from reelrank.llm import (
    byte_pairs,
    exact_dedup,
    language,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
)

FILTER_MODULES = (quality_rules, quality_classifier, toxicity, language, licenses)
JOB_MODULES = (
    *FILTER_MODULES,
    exact_dedup,
    simhash,
    substring_dedup,
    byte_pairs,
    packing,
)

if __name__ == "__main__":
    cli.main(parser=cli.build_parser(JOB_MODULES, "reelrank.llm"))
