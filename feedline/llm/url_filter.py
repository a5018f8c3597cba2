"""Allow and block verdicts for web addresses.

Rules decide first: a rule names a host with all its subdomains and the
beginning of a path, and the longest that fits wins. Addresses that no rule
covers are judged by a logistic regression on hashed character n-grams of host
and path and on the host's name parts. It is trained on a small labelled table of addresses, so a host that
spells a known theme in a new way is still recognised.

Everything runs in Spark expressions and Spark ML; the addresses are read once
and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host and beginning of the path, and what becomes of such addresses.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Labelled addresses (made up): unwanted ones sell, spam or track.
BLOCKED_ADDRESSES = """
pills-discount.test/buy best-pills-online.test/order pills4less.test/en/12 discount-meds.test/sale pharma-deals.test/pills
bets4you.test/join online-casino.test/bonus casino-spins.test/play lucky-slots.test/free poker-bonus.test/en/8
betting-tips.test/odds sports-bets.test/live win-money-fast.test/now free-money.test/claim easy-cash.test/loan
payday-loans.test/apply quick-loans.test/fr/3 spam-mails.test/list bulk-spam.test/send spam-links.test/de/77
link-farm.test/index content-farm.test/page/5 seo-farm.test/links ads-server.test/click ads-network.test/banner
ad-track.test/pixel track-clicks.test/id/9 tracker-ads.test/en/4 click-track.test/go popup-ads.test/show
adult-cams.test/live hot-singles.test/meet xxx-videos.test/watch sexy-chat.test/room free-porn.test/es/6
cracked-games.test/download free-keygen.test/get warez-files.test/zip torrent-cracks.test/top fake-watches.test/shop
replica-bags.test/buy miracle-diet.test/lose weight-loss-pills.test/offer crypto-doubler.test/invest
free-gift-cards.test/win prize-winner.test/claim cheap-viagra.test/order cheap-followers.test/buy
adult-dating.test/join videos.adult.test/new casino.lucky-win.test/play spam.offers.test/mail
""".split()
ALLOWED_ADDRESSES = """
city-library.test/books daily-news.test/en/2024/05 news.harbour.test/world/41 blog.garden.test/spring
www.university.test/courses/12 docs.software.test/install/3 m.weather.test/today history-museum.test/rooms
school-lessons.test/maths/7 recipes.kitchen.test/bread blog.travels.test/fr/92 www.orchestra.test/concerts
science-journal.test/articles/18 forum.gardeners.test/t/55 wiki.railways.test/lines www.townhall.test/de/25
static.gallery.test/paintings river-walks.test/maps letters.editor.test/es/31 blog.thought.test/en/625.html
www.mountain.test/huts hospital.test/departments/2 www.translation.test/en/381 m.theatre.test/plays/9
other.then.test/en/77 nation.test/fr/471 www.theory.test/essays/14 answers.question.test/q/88
blog.station.test/archive/6 astronomy.test/stars cycling-club.test/rides/5 www.parliament.test/debates
courtroom.test/rulings/64 m.harvest.test/es/20 handbook.nurses.test/care the-other-page.test/en/300
www.stonework.test/walls language.test/grammar/8 blog.ocean.test/whales/2 fire-service.test/advice
poems.archive.test/authors www.bridges.test/de/16 meteor.test/reports/11 film-history.test/silent
northern-lights.test/tours mother-and-child.test/health friendly-neighbours.test/street weekly-review.test/issues
hand-made-pottery.test/clay island-ferries.test/times thousand-islands.test/map tension-bridges.test/steel
distant-stars.test/chart lighthouse.test/history www.attention.test/research sand-dunes.test/walk
www.therapy.test/questions national-archive.test/en/52 choir.test/songs www.shelter.test/animals
""".split()

#: Paths that any site may have; every labelled host is also learnt with these,
#: so that they speak for neither side.
NEUTRAL_PATHS = ["", "/", "/en/12", "/de/345/", "/fr/67.html", "/es/890.html"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null; equally long ones go by the alphabet."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        domain = (host == name) | host.endswith(f".{name}")
        fitting.append(F.when(domain & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def character_ngrams(text: Column, sizes: tuple[int, ...] = (4, 5)) -> Column:
    """All n-grams of the characters of ``text``, repeats included."""

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda start: F.substr(text, start, F.lit(n)))

    return F.concat(*map(of_size, sizes))


def _features(host: Column, path: Column) -> Column:
    """N-grams of host and path and the host's whole name parts, told apart by a first
    letter. The top-level domain says nothing about content, nor do digits."""
    bare = F.regexp_replace(host, r"\.[^.]*$", "")
    name = F.concat(F.lit("^"), bare, F.lit("$"))
    shape = F.regexp_replace(path, "[0-9]+", "0")
    return F.concat(
        F.transform(F.split(bare, "[-._0-9]+"), lambda part: F.concat(F.lit("w"), part)),
        F.transform(character_ngrams(name), lambda g: F.concat(F.lit("h"), g)),
        F.transform(character_ngrams(shape), lambda g: F.concat(F.lit("p"), g)),
    )


def train_url_model(labelled: DataFrame, n_features: int = 1 << 18) -> PipelineModel:
    """Logistic regression on ``url`` and ``blocked`` (0 or 1)."""
    host, path = host_and_path(F.col("url"))
    grams = labelled.select(_features(host, path).alias("grams"), F.col("blocked").cast("double").alias("label"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=n_features, binary=True)
    regression = LogisticRegression(maxIter=30, regParam=0.01, probabilityCol="probability")
    return Pipeline(stages=[hashing, regression]).fit(grams.coalesce(1))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """``<id_col>, host, path, rule, verdict, blocked_score`` for every row of ``pages``.

    ``rule`` is the longest rule that fits, or null; then ``verdict`` is the
    model's, which blocks from a probability of 0.5. Null addresses and those
    without ``://`` have an empty host and path. Repeated rows and rows without
    an id are judged like any other; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    known = parts.select("*", _features(F.col("host"), F.col("path")).alias("grams"))
    scored = train_url_model(labelled).transform(known)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(rule == name, F.lit(verdict)) for name, verdict in rules.items()])
    by_model = F.when(F.col("prediction") == 1, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        F.col("_id").alias(id_col),
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(by_rule, by_model).alias("verdict"),
        F.get(vector_to_array("probability"), F.lit(1)).alias("blocked_score"),
    )


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """``url, blocked``: the labelled addresses, and their hosts with each neutral path."""
    rows = []
    for blocked, addresses in ((1, BLOCKED_ADDRESSES), (0, ALLOWED_ADDRESSES)):
        for address in addresses:
            host = address.partition("/")[0]
            rows += [(f"https://{place}", blocked) for place in (address, *(host + path for path in NEUTRAL_PATHS))]
    return spark.createDataFrame(rows, "url string, blocked int")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the addresses of all pages."""
    return judge_urls(table(spark, folder, "pages"), labelled_addresses(spark))
