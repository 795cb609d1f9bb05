"""Detect credentials in text: regexes find candidates and a random forest filters false positives.

The forest is trained on manually labelled findings and then compiled to a SQL expression, so
scanning uses only native Spark expressions.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wavetally.llm.documents import deterministic_rand, sample_bottom_k
from wavetally.operators.joins import join_lookup
from wavetally.sources.files import SharedPath
from wavetally.sources.tables import literal_table
from wavetally.workspace import materialize, generate_unique_path

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40
DICTIONARY_WORDS = 50_000
SHORTEST_WORD, LONGEST_WORD = 4, 12

# Keywords that appear near credentials, near harmless random identifiers, and in placeholders.
CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|key|bearer|auth|credential"
IDENTIFIER_WORDS = (
    "commit|revision|sha|sha1|sha256|md5|checksum|digest|hash|etag|uuid|id|order"
)
PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|test|placeholder|change|your|here|redacted|xxxx"
)

# A candidate is a value assigned to a credential keyword, or a long token that is not a plain word.
_ASSIGNMENT_PATTERN = r"""[:=][ \t]{0,3}["']?"""
_ASSIGNED_VALUE_PATTERN = rf"""(?=[:=])(?<=(?i:{CREDENTIAL_WORDS})["']?[ \t]{{0,3}}){_ASSIGNMENT_PATTERN}[^\s"']{{6,}}+"""
_TOKEN_PATTERN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=.[a-z_+/-]*+[A-Z0-9])[\w+/-]++(?:={1,2}(?![\w\"']))?"
_CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_TOKEN_PATTERN}"

_CHAR_CLASS_RUN_PATTERN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"

# Binary features, as feature name -> (input column, regex).
_REGEX_FEATURES = {
    "is_hexadecimal": ("value", r"\A\p{XDigit}+\z"),
    "has_placeholder": ("value", f"(?i){PLACEHOLDER_WORDS}|[<{{]"),
    "is_assigned": ("before", r"""[:=]\s*["']?\z"""),
    "after_credential_word": ("before", rf"(?i)({CREDENTIAL_WORDS})\w*\W*\z"),
    "after_identifier_word": ("before", rf"(?i)(?<![a-z])({IDENTIFIER_WORDS})\W*\z"),
    "after_placeholder_word": ("before", rf"(?i)\b({PLACEHOLDER_WORDS})\b"),
    "before_placeholder_word": ("after", rf"(?i)\b({PLACEHOLDER_WORDS})\b"),
    "in_test_path": (
        "path",
        r"(?i)(?<![a-z])(test|spec|fixture|mock|example|sample)s?(?![a-z])",
    ),
    "in_config_path": (
        "path",
        r"(?i)config|settings|credentials|\.(env|ini|ya?ml|properties)\b",
    ),
    "in_generated_path": ("path", r"(?i)[.-]lock\b|\.(sum|map|min\.js|svg)\z"),
}
_NUMERIC_FEATURES = (
    "length",
    "transitions",
    "digits",
    "capitals",
    "separators",
    "dictionary_coverage",
)
FEATURES = (*_NUMERIC_FEATURES, *_REGEX_FEATURES)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and the maximum number of training examples."""

    trees: int = 24
    depth: int = 8
    max_examples: int = 20_000
    seed: int = 1


@dataclass(frozen=True)
class SecretModel:
    """A `dictionary`, and one SQL expression per tree mapping `FEATURES` to a secret probability."""

    dictionary: DataFrame
    trees: tuple[str, ...]


def build_dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> DataFrame:
    """Build a `word` table from the `size` most frequent corpus words and the keywords above."""
    pattern = (
        rf"(?<![a-zA-Z0-9])[a-zA-Z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![a-zA-Z0-9])"
    )
    words = docs.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    word_counts = materialize(
        words.groupBy(lower("word").alias("word")).count(), "word-counts"
    )
    # Without this cutoff, every task would send its local top words to the single ranking task.
    frequent_words = word_counts.filter(
        col("count") >= _find_frequency_cutoff(word_counts, size)
    )
    top_words = frequent_words.orderBy(desc("count"), "word").limit(size).select("word")
    keywords = f"{CREDENTIAL_WORDS}|{IDENTIFIER_WORDS}|{PLACEHOLDER_WORDS}".split("|")
    keyword_table = literal_table(docs.sparkSession, zip(keywords), "word string")
    return materialize(top_words.union(keyword_table), "dictionary")


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Extract candidate secrets as `doc_id`, `path`, `start`, `value`, `before` and `after`.

    `start` is a zero-based character offset. Context is truncated at adjacent candidates. Null and
    empty texts have no candidates, and duplicate rows are counted once.
    """
    texts = docs.select("doc_id", path.cast("string").alias("path"), "text")
    with_matches = texts.withColumn(
        "matches", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    )
    with_gaps = with_matches.withColumn(
        "gaps", when(F.size("matches") > 0, split("text", _CANDIDATE_PATTERN))
    )

    def build_candidate(match: Column, index: Column) -> Column:
        gap = get("gaps", index)
        prefix = regexp_extract(match, rf"\A(?:{_ASSIGNMENT_PATTERN})?", 0)
        return struct(
            index.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            substr(match, F.length(prefix) + 1).alias("value"),
            right(concat(gap, prefix), lit(CONTEXT_CHARACTERS)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    key_columns = ["doc_id", "path", "text_hash"]
    candidates = with_gaps.withColumn("text_hash", xxhash64("text")).select(
        *key_columns, inline(transform("matches", build_candidate))
    )
    end = F.sum("advance").over(Window.partitionBy(*key_columns).orderBy("number"))
    start = (end - F.length("value")).alias("start")
    return candidates.distinct().select(
        "doc_id", "path", start, "value", "before", "after"
    )


def extract_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `FEATURES` to materialized findings with a non-empty `value`. Other nulls count as empty."""
    length = F.length("value")

    def matches_per_char(pattern: str) -> Column:
        return regexp_count("value", lit(pattern)) / length

    keyed_findings = findings.withColumn("value_hash", xxhash64("value"))
    with_coverage = join_lookup(
        keyed_findings,
        _count_dictionary_chars(keyed_findings, dictionary),
        ["value_hash"],
        "left",
    )
    features = {
        "length": length,
        "transitions": matches_per_char(_CHAR_CLASS_RUN_PATTERN) - 1 / length,
        "digits": matches_per_char("[0-9]"),
        "capitals": matches_per_char("[A-Z]"),
        "separators": matches_per_char("[^a-zA-Z0-9]"),
        "dictionary_coverage": coalesce("covered", lit(0)) / length,
    }
    for name, (column, pattern) in _REGEX_FEATURES.items():
        features[name] = coalesce(column, lit("")).rlike(pattern).cast("int")
    return with_coverage.withColumns(features).drop("value_hash", "covered")


def fit_secret_model(
    labelled_findings: DataFrame,
    dictionary: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> SecretModel:
    """Train on findings (`path`, `value`, `before`, `after`) with a boolean `is_secret` label.

    Findings without a value or label are ignored. If only one class is present, the model always
    predicts that class. With no labels at all, every candidate is classified as a secret.
    """
    label = col("is_secret").cast("int").alias("label")
    findings = labelled_findings.select("path", "value", "before", "after", label)
    valid_findings = materialize(
        findings.filter("value != '' AND label IS NOT NULL"), "labelled-findings"
    )
    sort_key = deterministic_rand(settings.seed, *findings.columns)
    sample = materialize(
        sample_bottom_k(
            valid_findings, valid_findings.count(), settings.max_examples, sort_key
        ),
        "sample",
    )
    min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretModel(dictionary, ("0D" if max_label == 0 else "1D",))

    # Use a single sorted file so that bootstrap sampling does not depend on the cluster.
    examples = (
        extract_features(sample, dictionary)
        .repartition(1)
        .sortWithinPartitions(sort_key)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = RandomForestClassifier(
        numTrees=settings.trees, maxDepth=settings.depth, seed=settings.seed
    )
    forest = classifier.fit(
        assembler.transform(materialize(examples, "examples").coalesce(1))
    )

    spark = labelled_findings.sparkSession
    model_path = SharedPath(spark, generate_unique_path(spark, "forest"))
    forest.save(str(model_path))
    model_path.discard_on_exit()
    node_rows = spark.read.parquet(str(model_path / "data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    return SecretModel(
        dictionary,
        tuple(_tree_to_sql(nodes, tree_id, 0) for tree_id in range(settings.trees)),
    )


def classify_findings(
    findings: DataFrame, model: SecretModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `FEATURES`, followed by the forest's `score` and `is_secret`, to materialized findings."""
    tree_scores = array(*map(expr, model.trees))
    score = aggregate(tree_scores, lit(0.0), lambda acc, x: acc + x) / len(model.trees)
    scored = extract_features(findings, model.dictionary).withColumn("score", score)
    return scored.withColumn("is_secret", col("score") >= threshold)


def scan_secrets(
    docs: DataFrame, path: Column, model: SecretModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Classify all candidates, returning `doc_id`, `path`, `start`, `length`, `score`, `is_secret`.

    The matched values are omitted so that the report is safe to share.
    """
    candidates = materialize(find_candidates(docs, path), "candidates")
    classified = classify_findings(candidates, model, threshold)
    return classified.select("doc_id", "path", "start", "length", "score", "is_secret")


def _find_frequency_cutoff(word_counts: DataFrame, words_needed: int) -> int:
    """Return the largest power-of-two `count` cutoff that retains `words_needed` words, or 1."""
    bit_length = F.length(F.bin("count"))
    for num_bits, bucket_size in sorted(
        word_counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (words_needed := words_needed - bucket_size) <= 0:
            return 1 << num_bits - 1
    return 1


def _count_dictionary_chars(
    keyed_findings: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count the characters covered by dictionary words for each `value_hash`."""
    lookahead_pattern = lit(f"(?s)(?=([a-z]{{0,{LONGEST_WORD}}})).")
    lookaheads = posexplode(regexp_extract_all(lower("value"), lookahead_pattern, 1))
    positions = (
        keyed_findings.select("value_hash", "value")
        .distinct()
        .select("value_hash", lookaheads)
    )
    substrings = positions.filter(F.length("col") >= SHORTEST_WORD).withColumn(
        "size", explode(sequence(lit(SHORTEST_WORD), F.length("col")))
    )
    # Safe to broadcast: `build_dictionary` bounds both the number and the length of the words.
    matched_words = substrings.join(
        broadcast(dictionary), left("col", "size") == col("word"), "semi"
    )
    covered_position = explode(sequence("pos", col("pos") + col("size") - 1)).alias(
        "inside"
    )
    return (
        matched_words.select("value_hash", covered_position)
        .groupBy("value_hash")
        .agg(F.size(collect_set("inside")).alias("covered"))
    )


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
    feature, (threshold,) = (
        FEATURES[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold,
    )
    left_sql, right_sql = (
        _tree_to_sql(nodes, tree_id, child_id)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"IF({feature} <= {threshold!r}D, {left_sql}, {right_sql})"
