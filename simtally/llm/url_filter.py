"""URL filter: written rules first, a trained classifier for every other page.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted to a small table of labelled urls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.frames import lower_ascii, read_table

FEATURES = 1 << 16
NGRAM_SIZES = (3, 4, 5)
# Share of unwanted pages to expect on the web; a url that tells nothing is judged by it.
UNWANTED_SHARE = 0.2

# (host, path, verdict): a rule holds for the host and all of its subdomains.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Urls made up for training: gambling, adult, advertising and spam hosts are unwanted, ordinary sites are wanted.
UNWANTED_URLS = [
    "https://casino-win.example.org/en/14", "http://best-casino.example.org/de/2", "https://online-casino.example.net/en/play",
    "https://m.casino-bonus.example.com/fr/7", "http://free-bets.example.com/en/27", "https://www.free-bets.example.org/de/90",
    "https://sports-bets.example.net/en/odds", "http://poker-win.example.org/en/3", "https://jackpot-slots.example.com/es/8",
    "https://adult-x.example.net/en/196", "http://m.adult-x.example.org/fr/55", "https://adult-video.example.com/en/9",
    "http://xxx-cams.example.net/en/1", "https://hot-xxx.example.org/de/4", "https://spam-farm.example.org/es/750",
    "http://www.spam-farm.example.com/en/11", "https://link-farm.example.net/en/seo", "http://cheap-pills.example.org/en/buy",
    "https://free-pills.example.com/en/order", "http://win-prize.example.net/en/claim", "https://blog.casino-win.example.net/de/61",
    "http://ads-track.example.org/en/62", "https://www.ads-track.example.com/de/8", "http://grand-casino.example.com/fr/1",
    "https://casino.example.org/en/tables", "http://blog.spam-farm.example.net/fr/5", "https://blog.adult-x.example.com/en/33", "http://m.free-bets.example.net/es/71",
]
WANTED_URLS = [
    "https://news.example.org/en/14", "http://www.library.example.org/de/2", "https://city-museum.example.net/en/visit",
    "https://m.weather.example.com/fr/7", "http://recipes.example.com/en/27", "https://www.garden-club.example.org/de/90",
    "https://university.example.net/en/courses", "http://history.example.org/en/3", "https://open-maps.example.com/es/8",
    "https://science.example.net/en/196", "http://m.travel.example.org/fr/55", "https://book-review.example.com/en/9",
    "http://school.example.net/en/1", "https://health-service.example.org/de/4", "https://theatre.example.org/es/750",
    "http://www.bicycle.example.com/en/11", "https://train-times.example.net/en/plan", "http://farmers.example.org/en/market",
    "https://blog.the-reader.example.com/en/order", "http://letters.example.net/en/archive", "https://blog.nature.example.net/de/61",
    "http://blog.teacher.example.net/fr/5", "https://blog.weather.example.com/en/33", "http://m.history.example.net/es/71",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def _ngrams(part: str, mark: str) -> Column:
    """Character n-grams of a column, its ends marked, each headed by ``mark``."""
    padded = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    # A lookahead matches at every character, so this takes time in proportion to the length.
    grams = [
        F.transform(F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1), lambda gram: F.concat(F.lit(mark), gram))
        for n in NGRAM_SIZES
    ]
    return F.concat(*grams)


def _with_ngrams(pages: DataFrame) -> DataFrame:
    return pages.withColumn("ngrams", F.concat(_ngrams("host", "h"), _ngrams("path", "p")))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier to ``url string, unwanted double``, a table of a few thousand rows at most."""
    host, path = host_and_path(F.col("url"))
    weight = F.when(F.col("unwanted") == 1, UNWANTED_SHARE).otherwise(1 - UNWANTED_SHARE)
    rows = _with_ngrams(
        labelled.select("url", "unwanted", weight.alias("weight"), host.alias("host"), path.alias("path"))
    ).coalesce(1)
    return Pipeline(
        stages=[
            HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(labelCol="unwanted", weightCol="weight", regParam=0.001, maxIter=50),
        ]
    ).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, unwanted``.

    A rule fits when the host is the rule's or below it and the path starts
    with the rule's; the longest fitting rule decides, and ``rule`` names it.
    Pages without one get the classifier's verdict and a null ``rule``.
    ``unwanted`` is the classifier's probability.  A null url, or one without
    ``://``, has an empty host and path and is judged like any other.  Other
    columns are ignored, repeated rows are each judged, and an empty table
    gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    parts = _with_ngrams(pages.select("page_id", "url", host.alias("host"), path.alias("path")))
    scored = model.transform(parts).withColumn("unwanted", vector_to_array("probability")[1])
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    # Built from the shortest rule up, so the longest is asked first.
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = (F.col("host") == rule_host) | F.endswith(F.col("host"), F.lit("." + rule_host))
        fits = fits & F.startswith(F.col("path"), F.lit(rule_path))
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return scored.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "unwanted")


def url_verdicts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's verdict under the standing rules and the trained filter."""
    rows = [(url, 1.0) for url in UNWANTED_URLS] + [(url, 0.0) for url in WANTED_URLS]
    model = train_url_model(spark.createDataFrame(rows, "url string, unwanted double"))
    return judge_urls(read_table(spark, source_dir, "pages"), model)
