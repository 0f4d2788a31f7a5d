"""CLI entry point for the corpus queries: ``python -m fleetlake.llm NAME --data-dir FOLDER``."""

from fleetlake.cli import main
from fleetlake.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.host_rule_verdicts,
    queries.line_quality_scores,
    queries.toxicity_scores,
    queries.target_likeness,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.packed_documents,
    queries.document_shards,
)

if __name__ == "__main__":
    raise SystemExit(main(functions=COMMANDS))
