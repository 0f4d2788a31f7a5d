"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the raw table directory.
All but the last return exactly the columns of the documents table. Null text is treated as empty;
see each stage's operator for how ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlake.llm.decontamination import find_contamination
from fleetlake.llm.jaccard_join import keep_one_per_class
from fleetlake.llm.quality_rules import apply_quality_rules, compute_quality_signals
from fleetlake.llm.queries import TOXICITY_THRESHOLD, packing_plan, train_toxicity_model
from fleetlake.llm.tables import BENCHMARK, DOCUMENT_COLUMNS, DOCUMENTS
from fleetlake.llm.toxicity import score_toxicity
from fleetlake.plans.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, with strictness based on their host's quality."""
    evaluated = apply_quality_rules(
        compute_quality_signals(docs.select(*DOCUMENT_COLUMNS))
    )
    return evaluated.where("kept").select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the raw labelled corpus."""
    scored = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )
    return scored.where(col("score") < TOXICITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return keep_one_per_class(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    contamination = find_contamination(
        docs.select(*DOCUMENT_COLUMNS), BENCHMARK.load(spark, sf_dir)
    )
    return contamination.where("n_hit = 0").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining documents to a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the raw documents, materializing each stage's output as Parquet."""
    df = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
