"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the previous stage's output. All but the last preserve the input columns, regardless of their
names. Texts are never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.bpe import encode_and_decode, read_ranks
from caseloom.llm.columns import DOC_ID, text_or_empty
from caseloom.llm.exact_dedup import drop_exact_duplicates
from caseloom.llm.jaccard_join import drop_near_duplicates
from caseloom.llm.language_id import filter_known_languages, fit_language_profiles
from caseloom.llm.mixing import SOURCE, apply_mixture_plan
from caseloom.llm.pieces import resolve_tokenizer_path
from caseloom.llm.queries import MULTILINGUAL_RANKS, read_documents, standard_mixture
from caseloom.sources.parquet import write_table
from caseloom.workspace import resolve_output_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labeled documents and drop texts that match none of them.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a row, and if no row is labeled,
    all texts with letters are kept. Rows are classified independently, so duplicate rows get the same result.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id.

    Duplicate rows collapse to one. Null text is treated as empty, and a null id is kept only if no duplicate has an id.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity of at least 80% on five-word shingles).

    All rows with a retained id are kept, as are rows with a null id, a null text or no words.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that every source, including the null source, meets its target word count.

    Null texts and texts without words are dropped. Duplicate rows are sampled equally often, and null ids get no
    special treatment.
    """
    return apply_mixture_plan(docs, standard_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text and flag whether the token ids decode back to the original.

    Null or empty text yields no tokens, and duplicate rows are kept. Of the input columns, only ``doc_id``, ``lang``
    and ``source`` are retained.
    """
    ranks = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    round_trip = F.col("decoded") == text_or_empty().cast("binary")
    return encode_and_decode(docs, ranks).select(
        DOC_ID,
        "lang",
        SOURCE,
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on a folder's ``documents``. Each stage writes a table named after it, which the next reads."""
    docs = read_documents(spark, sf_dir)
    folder = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs
