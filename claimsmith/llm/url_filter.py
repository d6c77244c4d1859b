"""Allow or block URLs: listed rules first, boosted trees on lexical features for the rest.

Everything is column expressions and Spark ML, so the URLs never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path prefixes with their verdicts.  A host covers its subdomains, and the longest fitting rule wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Words that mark a host as unwanted.  They label the training URLs; the trees never see them.
UNWANTED_WORDS = ["adult", "ads", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "track", "viagra", "warez", "xxx"]
#: Distinct training URLs of each class, picked by hash.
SAMPLE_PER_CLASS = 10_000
_TREES, _DEPTH = 12, 4

_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "longest_label": "array_max(transform(split(host, '[.]'), label -> length(label)))",
    "depth": "length(path) - length(translate(path, '/', ''))",
    "labels": "length(host) - length(translate(host, '.', ''))",
    "hyphens": "length(host) - length(translate(host, '-', ''))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "host_digits": "length(regexp_replace(host, '[^0-9]', ''))",
    "vowel_ratio": "length(regexp_replace(host, '[^aeiou]', '')) / greatest(length(letters), 1)",
    "parameters": "length(url) - length(translate(url, '&=', ''))",
    # Shannon entropy of the characters of all the host's labels.
    "entropy": """aggregate(array_distinct(filter(split(letters, ''), c -> c != '')), 0D, (sum, c) -> sum
        - (length(letters) - length(replace(letters, c, ''))) / length(letters) * log2((length(letters) - length(replace(letters, c, ''))) / length(letters)))""",
}


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null or where ``://`` is missing."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: F.Column, path: F.Column, rules: list[str]) -> F.Column:
    """The longest rule for the host or a parent domain whose path starts the URL's path, else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        found.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def with_features(urls: DataFrame, suffixes: DataFrame | None) -> DataFrame:
    """Lexical features of ``url``, ``host`` and ``path``; ``suffixes`` holds each top domain's share of unwanted URLs."""
    named = urls.withColumn("letters", F.translate("host", ".", "")).withColumn("suffix", F.substring_index("host", ".", -1))
    named = named.withColumns({name: F.coalesce(F.expr(rule).cast("double"), F.lit(0.0)) for name, rule in _FEATURES.items()})
    if suffixes is None:
        return named
    return named.join(F.broadcast(suffixes), "suffix", "left").fillna(0.0, ["suffix_share"])


def labelled_urls(urls: DataFrame) -> DataFrame:
    """Distinct URLs of ``urls(url)`` labelled 1 where the host has an unwanted word between separators, else 0."""
    host, path = url_parts(F.col("url"))
    word = rf"(^|[.-])({'|'.join(UNWANTED_WORDS)})([.-]|$)"
    return urls.where("url is not null").select("url", host.alias("host"), path.alias("path")).distinct().withColumn("label", F.col("host").rlike(word).cast("double"))


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] | None = None, url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Judge every URL: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``unwanted``, the trees' probability.

    ``labelled(url, host, path, label)`` trains the trees on up to ``SAMPLE_PER_CLASS`` rows of
    each class.  If it lacks one of the classes there is nothing to learn, and URLs without
    a rule are allowed.  A null URL has an empty host and path and is judged like an empty one.
    Repeated rows give repeated results.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url")).withColumns({"host": host, "path": path})
    by_hash = F.xxhash64("url")
    sample = labelled.where("label = 0").orderBy(by_hash).limit(SAMPLE_PER_CLASS).unionByName(labelled.where("label = 1").orderBy(by_hash).limit(SAMPLE_PER_CLASS))
    sample = sample.persist()
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) == 2:
        top = F.substring_index("host", ".", -1).alias("suffix")
        # A domain is at most 63 characters and few exist, so this table is small for any sample.
        suffixes = sample.groupBy(top).agg((F.sum("label") / (F.count("*") + 10)).alias("suffix_share")).persist()
        inputs = VectorAssembler(inputCols=[*_FEATURES, "suffix_share"], outputCol="features")
        trees = GBTClassifier(maxIter=_TREES, maxDepth=_DEPTH, seed=1, weightCol="weight")
        weighted = with_features(sample, suffixes).withColumn("weight", F.when(F.col("label") == 1, 1.0 / sizes[1.0]).otherwise(1.0 / sizes[0.0]) * sum(sizes.values()))
        model = trees.fit(inputs.transform(weighted).select("features", "label", "weight"))
        scored = model.transform(inputs.transform(with_features(rows, suffixes)))
        scored = scored.withColumn("unwanted", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("unwanted", F.lit(0.0))
    rule = fitting_rule(F.col("host"), F.col("path"), list(rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == name, F.lit(verdict)) for name, verdict in rules.items()], F.when(F.col("unwanted") >= 0.5, F.lit("block")).otherwise(F.lit("allow")))
    return scored.withColumn("rule", rule).select("page_id", "host", "path", "rule", by_rule.alias("verdict"), "unwanted")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of all pages; the trees learn from the same URLs, labelled by unwanted words."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return url_verdicts(pages, labelled_urls(pages))
