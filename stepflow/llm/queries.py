"""Queries that apply the corpus operators to full tables. Each takes ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.llm.filter_audit import FilterAudit, text_counts
from stepflow.llm.fixed_point import quantize, scaled_squared_distance
from stepflow.llm.jaccard_join import JaccardJoin
from stepflow.llm.main_text import extract_main_text
from stepflow.llm.mixing import Mixture, cyclic_weights
from stepflow.llm.nearest_neighbours import VectorIndex
from stepflow.llm.packing import tokenize_and_split, pack
from stepflow.llm.quality import QualityRules
from stepflow.llm.secret_scan import BASE_RULES, find_secrets
from stepflow.llm.tables import read_corpus_table, tokenizer_file
from stepflow.llm.tokenizer import TextEncoder
from stepflow.llm.url_filter import UrlRule, classify_urls
from stepflow.llm.whitening import Whitening, is_finite_vector
from stepflow.llm.wordpiece import PieceAutomaton, count_tokens
from stepflow.sources.scratch import materialize

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    documents = read_corpus_table(spark, folder, "documents", spread=True)
    chunks = tokenize_and_split(
        documents, TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base-rule span counts and digest, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_corpus_table(spark, folder, "documents", spread=True)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, quality flags and distances from its language reference."""
    documents = read_corpus_table(spark, folder, "documents", spread=True)
    return QualityRules().fit_and_assess(documents)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words, greedy word pieces and out-of-vocabulary words in each document."""
    documents = read_corpus_table(spark, folder, "documents", spread=True)
    automaton = PieceAutomaton.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(documents.select("doc_id", "text"), automaton).drop("text")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 4-word shingles."""
    documents = read_corpus_table(spark, folder, "documents", spread=True)
    return JaccardJoin(width=4, min_percent=85).components(documents)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a mixture with cyclic source weights 5, 2, 1."""
    documents = read_corpus_table(spark, folder, "documents", spread=True)
    return Mixture(cyclic_weights(5, 2, 1)).plan(documents)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to the learned model."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return four whitened components per vector, after quantizing to steps of 1/256.

    The whitening transform is fitted on the deduplicated vectors.
    """
    vector = F.col("embedding")
    embeddings = read_corpus_table(spark, folder, "embeddings").filter(
        is_finite_vector(vector)
    )
    quantized = embeddings.select("vec_id", quantize(vector, 256).alias("embedding"))
    distinct_vectors = materialize(quantized.select(vector).distinct())
    whitening = Whitening.fit(distinct_vectors, n_components=4)
    whitened = whitening.apply(quantized).withColumn(
        "deviation", scaled_squared_distance(vector, distinct_vectors, whitening.n_rows)
    )
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("no", "value")
    ).select(
        "vec_id",
        (F.col("no") + 1).alias("component"),
        F.lit(whitening.n_rows).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, "no").alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing markup and boilerplate."""
    pages = read_corpus_table(spark, folder, "pages", spread=True)
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report removals per source and step for every ordering of five common cleaning filters."""
    text = F.col("text")
    counts = text_counts(text)
    fail_conditions = {
        "A": counts["n_words"] < 200,
        "B": 100 * counts["n_distinct_words"] < 50 * counts["n_words"],
        "C": 100 * counts["n_capitals"] > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels")
    return FilterAudit(fail_conditions, copy_filter="E").report(
        documents, labels, F.col("source")
    )
