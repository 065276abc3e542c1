"""License detection with a trained paragraph classifier, using only Spark SQL functions and MLlib.

A sparse logistic regression over word unigrams and bigrams gives each paragraph a probability for
each license family and for `unknown`, calibrated on held-out examples. A family more probable than
`unknown` is confirmed if the paragraph also contains most of one of that family's templates.

Paragraph n-grams are matched against the model with a broadcast join. Only in-vocabulary n-grams
are shuffled, as one set per paragraph.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.constants import constant
from tallymart.llm import license_texts
from tallymart.llm.license_texts import PROPRIETARY, UNKNOWN
from tallymart.sources.scratch import discard, stage

MAX_EXAMPLES = 50_000
# The templates are fixed, so this limits the broadcast size to a few megabytes.
MAX_FEATURES = 20_000
MIN_SIMILARITY = 0.8
# A newline ends a paragraph after a sentence or before a blank line; otherwise it is a line wrap.
PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"

_TEMPERATURES = [2 ** (step / 4) for step in range(-4, 9)]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]
# When ranking a family's templates, each missing n-gram cancels out this many matched n-grams.
_MISS_PENALTY = 4
_PARAGRAPH_KEYS = ["doc_id", "paragraph_no", "paragraph_hash"]


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier. `weights` has one row per `gram`, and `templates` one per family."""

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0


def _literal_dataframe(
    spark: SparkSession, records: Iterable[dict], fields: str
) -> DataFrame:
    literal = constant(list(records), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def built_in_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in labeled paragraphs. Add your own to train on other license wordings."""
    fields = "paragraph: string, family: string, held_out: boolean"
    return _literal_dataframe(spark, license_texts.labelled_paragraphs(), fields)


def _explode_ngrams(paragraphs: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per word unigram and bigram in each `paragraph`."""
    normalized = F.replace(F.lower("paragraph"), F.lit("licenc"), F.lit("licens"))
    tokenized = paragraphs.select(
        *keys, F.split(normalized, r"[^\p{L}\p{N}]+").alias("words")
    )
    words = tokenized.select(
        *keys, "words", F.posexplode_outer("words").alias("at", "word")
    )
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("at") + 1))
    return words.select(*keys, F.explode_outer(F.array("word", bigram)).alias("gram"))


def _with_informative_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add a `grams` column of distinct n-grams, excluding those made up only of stop words."""
    words = F.split("gram", " ")
    is_complete = ~F.array_contains(words, "")
    is_informative = is_complete & F.exists(
        words, lambda word: ~word.isin(license_texts.FUNCTION_WORDS)
    )
    ngrams = F.sort_array(F.collect_set(F.when(is_informative, F.col("gram")))).alias(
        "grams"
    )
    return (
        _explode_ngrams(paragraphs, paragraphs.columns)
        .groupBy(paragraphs.columns)
        .agg(ngrams)
    )


def _logits(paragraphs: DataFrame, keys: list[str], model: LicenseModel) -> DataFrame:
    """Return `keys`, `logits` and in-vocabulary `grams` for paragraphs with any such n-gram."""
    in_vocab = _explode_ngrams(paragraphs, keys).join(
        F.broadcast(model.weights), "gram", "left_semi"
    )
    distinct_ngrams = in_vocab.groupBy(keys).agg(
        F.explode(F.collect_set("gram")).alias("gram")
    )
    logits = (
        F.sum(F.col("weights")[i]) + bias for i, bias in enumerate(model.intercepts)
    )
    return (
        distinct_ngrams.join(F.broadcast(model.weights), "gram")
        .groupBy(keys)
        .agg(F.array(*logits).alias("logits"), F.collect_list("gram").alias("grams"))
    )


def _probabilities(
    model: LicenseModel, temperature: Column, unknown_shift: Column
) -> Column:
    unknown_idx = model.families.index(UNKNOWN)
    scores = F.transform(
        "logits",
        lambda z, i: (z + F.when(i == unknown_idx, unknown_shift).otherwise(0))
        / temperature,
    )

    def log_add_exp(a: Column, b: Column) -> Column:
        return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))

    def normalize(log_total: Column) -> Column:
        return F.transform(scores, lambda score: F.exp(score - log_total))

    return F.aggregate(scores, F.lit(float("-inf")), log_add_exp, normalize)


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the temperature and `unknown` logit shift that minimize held-out log loss.

    As in Platt scaling, labels are smoothed, more strongly for rarer families. Without smoothing,
    a perfectly classified held-out set would push the probabilities to 0 and 1.
    """
    known_examples = held_out.filter(F.col("family").isin(model.families))
    grid = (
        _logits(known_examples, ["paragraph", "family"], model)
        .withColumn("doubt", 1 / (F.count("*").over(Window.partitionBy("family")) + 2))
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("unknown_shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
    )
    param_cols = ["temperature", "unknown_shift"]
    label_position = F.array_position(F.lit(model.families), F.col("family")).cast(
        "int"
    )
    label_prob = F.element_at(
        _probabilities(model, *map(F.col, param_cols)), label_position
    )
    loss = F.expr(
        "round(avg((doubt - 1) * ln(p + 1e-12) - doubt * ln(1 - p + 1e-12)), 9) AS loss"
    )
    losses = grid.withColumn("p", label_prob).groupBy(param_cols).agg(loss)
    best_params = losses.orderBy("loss", *param_cols).drop("loss").first()
    return replace(model, **best_params.asDict()) if best_params else model


def _build_templates(spark: SparkSession) -> DataFrame:
    fields = "paragraph: string, family: string, license_id: string"
    templates = _with_informative_ngrams(
        _literal_dataframe(spark, license_texts.templates(), fields)
    )
    templates_agg = F.collect_list(F.struct("license_id", "grams")).alias("templates")
    return stage(templates.groupBy("family").agg(templates_agg).coalesce(1))


def train(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> LicenseModel:
    """Fit the classifier on `paragraph` and `family`, and calibrate it on the `held_out` rows.

    Uses at most `max_examples` distinct rows without nulls, sampled by hash. The training rows must
    include the `unknown` family and at least one other.
    """
    spark = examples.sparkSession
    valid = examples.select("paragraph", "family", "held_out").dropna().distinct()
    sampled = valid.orderBy(F.xxhash64("paragraph"), *valid.columns).limit(max_examples)
    featurized = stage(
        _with_informative_ngrams(sampled)
        .coalesce(1)
        .sortWithinPartitions(valid.columns)
    )
    training = featurized.filter(~F.col("held_out"))

    indexer = StringIndexer(
        inputCol="family", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(training)
    families = list(indexer.labels)
    if UNKNOWN not in families or len(families) < 2:
        raise ValueError(
            f"The examples need the family {UNKNOWN} and at least one other"
        )
    doc_freqs = (
        training.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    )
    vocab = [
        row["gram"]
        for row in doc_freqs.orderBy(F.desc("count"), "gram").take(MAX_FEATURES)
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocab, "grams", "features", binary=True
    )
    lr = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=50,
    )
    lr_model = lr.fit(vectorizer.transform(indexer.transform(training)))

    # Quantize the weights to exact binary fractions so sums don't depend on the order of addition.
    coefs = (lr_model.coefficientMatrix.toArray().T * 4096).round() / 4096
    weight_rows = [
        {"gram": g, "weights": w.tolist()} for g, w in zip(vocab, coefs) if w.any()
    ]
    templates = _build_templates(spark)
    weights = (
        templates.select(F.explode(F.flatten("templates.grams")).alias("gram"))
        .distinct()
        .join(
            _literal_dataframe(
                spark, weight_rows, "gram: string, weights: array<double>"
            ),
            "gram",
            "full",
        )
        .withColumn(
            "weights", F.coalesce("weights", F.array_repeat(F.lit(0.0), len(families)))
        )
    )
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenseModel(families, intercepts, stage(weights.coalesce(1)), templates)
    model = _calibrate(model, featurized.filter("held_out"))
    discard(featurized)
    return model


def _closest_template() -> Column:
    def score_template(template: Column) -> Column:
        size = F.size(template["grams"])
        matched = F.array_intersect(template["grams"], "grams")
        score = F.size(matched) - _MISS_PENALTY * (size - F.size(matched))
        similarity = (F.size(matched) / size).alias("similarity")
        return F.struct(
            score,
            similarity,
            template["license_id"].alias("id"),
            matched.alias("found"),
        )

    return F.array_max(F.transform("templates", score_template))


def scan_paragraphs(
    documents: DataFrame,
    model: LicenseModel,
    min_similarity: float = MIN_SIMILARITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per paragraph and predicted license family.

    The columns are `doc_id`, the zero-based `paragraph_no`, `family`, its calibrated `probability`,
    the closest template's `license_id`, `similarity` (the fraction of that template's n-grams found
    in the paragraph) and `confirmed` (whether that reaches `min_similarity`). Families other than
    the most probable are returned only if they are confirmed and match an n-gram that no
    higher-ranked confirmed family covers. A paragraph with no in-vocabulary n-grams is unknown.
    """
    exploded = F.posexplode_outer(F.split(text, PARAGRAPH_END)).alias(
        "paragraph_no", "paragraph"
    )
    paragraphs = documents.select(F.col(doc_id).alias("doc_id"), exploded)
    paragraphs = paragraphs.withColumn("paragraph_hash", F.xxhash64("paragraph"))
    scored = _logits(paragraphs, _PARAGRAPH_KEYS, model)
    probabilities = _probabilities(
        model, F.lit(model.temperature), F.lit(model.unknown_shift)
    )
    prob_by_family = F.map_from_arrays(F.lit(model.families), "chances")
    predictions = (
        scored.withColumn("chances", probabilities)
        .select("*", F.explode_outer(prob_by_family).alias("family", "probability"))
        .filter(F.col("probability") > F.col("chances")[model.families.index(UNKNOWN)])
    )
    matches = (
        predictions.join(F.broadcast(model.templates), "family", "left")
        .withColumn("closest", _closest_template())
        .select(
            *_PARAGRAPH_KEYS,
            "family",
            "probability",
            "closest.*",
            (F.col("closest.similarity") >= min_similarity)
            .eqNullSafe(True)
            .alias("confirmed"),
            F.array_intersect("grams", F.flatten("templates.grams")).alias("wording"),
        )
    )
    rank_window = Window.partitionBy(_PARAGRAPH_KEYS).orderBy(
        F.desc("probability"), "family"
    )
    preceding_rows = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    covered = F.collect_list(F.when(F.col("confirmed"), F.col("wording"))).over(
        preceding_rows
    )
    has_new_ngrams = F.col("confirmed") & (
        F.size(F.array_except("found", F.flatten(covered))) > 0
    )
    flagged = matches.withColumn(
        "listed", (F.row_number().over(rank_window) == 1) | has_new_ngrams
    )
    detail_cols = F.col("id").alias("license_id"), "similarity", "confirmed"
    return flagged.filter("listed").select(
        *_PARAGRAPH_KEYS[:2], "family", "probability", *detail_cols
    )


def scan(
    documents: DataFrame,
    model: LicenseModel,
    min_similarity: float = MIN_SIMILARITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan every paragraph for licenses and return one summary row per `doc_id`.

    `family`, `license_id`, `probability`, `similarity` and `paragraph_no` describe the first
    confirmed finding, with any license grant taking precedence over a proprietary notice.
    `families` lists all confirmed families, and `unconfirmed` counts the predictions that no
    template confirmed.

    A document with no confirmed finding, such as a null or empty text, gets the family `unknown`
    and null details. Rows with the same id, including null, are treated as one document. Other
    columns are ignored, and empty input returns no rows.
    """
    findings = scan_paragraphs(documents, model, min_similarity, doc_id, text)
    with_all_docs = findings.unionByName(
        documents.select(F.col(doc_id).alias("doc_id")), True
    )
    is_confirmed = F.col("confirmed")
    detail_cols = ["license_id", "probability", "similarity", "paragraph_no"]
    is_proprietary = F.col("family") == PROPRIETARY
    sort_keys = (
        is_proprietary,
        F.col("paragraph_no").alias("place"),
        -F.col("probability"),
    )
    sortable_finding = F.struct(*sort_keys, "family", *detail_cols)
    summary = with_all_docs.groupBy("doc_id").agg(
        F.min(F.when(is_confirmed, sortable_finding)).alias("best"),
        F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
            "families"
        ),
        F.count_if(~is_confirmed).alias("unconfirmed"),
    )
    return summary.select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        *(f"best.{name}" for name in detail_cols),
        "families",
        "unconfirmed",
    )
