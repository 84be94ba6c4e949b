"""Allow or block URLs: by rules where one fits, else by a model of their characters.

The model is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs.  Everything runs as DataFrame
expressions and Spark ML stages, so no URL leaves the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters to an n-gram, and the number of features they are hashed to.
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16

# A URL without a rule is blocked if the model gives blocking at least this probability.
BLOCK_FROM = 0.5

# Unwanted sites by what they offer (gambling, medicine without prescription, pornography,
# advertising and tracking, link farms), with hosts made up for the purpose.
BLOCKED_URLS = """
casino-royal.example.com/play/slots
best-casino.example.org/bonus
www.casino-online.example.net/en/12
live-casino-games.example.com/
free-bets.example.org/today
sports-bets.example.com/odds/football
www.bets-and-odds.example.net/live
poker-win.example.com/tables/3
big-win-jackpot.example.org/spin
win-money-now.example.net/start
lotto-win.example.com/fr/8
cheap-pills.example.org/order
www.pills-online.example.com/no-prescription
diet-pills.example.net/buy
cheap-viagra.example.com/pharmacy
discount-pharmacy-pills.example.org/de/4
cheap-meds.example.net/offers
adult-videos.example.com/watch/99
www.adult-chat.example.org/rooms
free-adult-cams.example.net/live
xxx-movies.example.com/free
hot-porn.example.org/videos
adult-x-tube.example.net/en/5
sex-dating.example.com/join
ads-server.example.com/banner?id=4
www.ads-network.example.net/click
track-ads.example.org/pixel.gif
ad-tracker.example.com/track/77
click-track.example.net/redirect
popup-ads.example.org/show
spam-links.example.com/page/1
www.link-farm.example.org/links
seo-spam-farm.example.net/backlinks
farm-of-links.example.com/seo
cheap-followers.example.net/buy-likes
free-download-crack.example.com/keygen
""".split()

# Ordinary sites: news, schools, shops, projects, government, personal pages.
ALLOWED_URLS = """
www.example.com/
example.org/about
blog.example.net/2021/05/spring
news.example.com/world/europe/1234
www.daily-news.example.org/politics
weather.example.net/forecast/berlin
library.example.org/catalogue/books
www.city-library.example.com/events
university.example.org/research/physics
school.example.net/timetable
docs.example.com/guide/install.html
wiki.example.org/history_of_art
forum.example.net/thread/5512
m.example.com/en/120
m.sports-news.example.org/results
www.football-club.example.com/team
shop.example.com/shoes/running
www.furniture-store.example.net/chairs
recipes.example.org/soup/tomato
www.cooking-at-home.example.com/fr/31
travel.example.net/italy/rome
hotels-in-vienna.example.org/rooms
museum.example.com/exhibitions
www.theatre.example.org/programme
music.example.net/albums/jazz
photos.example.com/mountains
www.hospital.example.org/departments
health.example.com/advice/sleep
www.pharmacists-association.example.org/members
bank.example.net/accounts
insurance.example.com/claims/form
government.example.org/services/passport
www.parliament.example.net/debates
maps.example.com/street/12
trains.example.org/timetable/north
www.gardening.example.net/roses
birds.example.org/species/robin
astronomy.example.com/stars
code.example.net/project/readme
download.example.org/releases/1.2
mail.example.com/help
www.law-firm.example.net/contact
jobs.example.org/engineer
blog.the-other-side.example.com/en/36
blog.nation.example.net/de/72?page=2
www.weather-station.example.org/es/455.html
thread-and-needle.example.com/en/9#top
this-and-that.example.org/fr/61
winter-sports.example.net/skiing
www.address-book.example.com/people
adults-education.example.org/courses
farmers-market.example.com/vegetables
alphabet.example.net/letters
www.three-rivers.example.com/tours
""".split()


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_url_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with host (A-Z in lower case) and path; both empty without a ``://``, also for a null URL.

    The host is what stands between ``://`` and the next ``/``, ``?`` or ``#``; the path follows, up to
    ``?`` or ``#``.  Columns of these names are replaced.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(F.col(url_col), pattern, n), F.lit(""))
    host = F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": part(2)})


def _grams(text: Column, mark: str) -> Column:
    """All n-grams of a text with its ends marked, in time linear in its length."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    # A lookahead takes no characters, so matches overlap.
    found = [F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAM_SIZES]
    return F.transform(F.concat(*found), lambda gram: F.concat(F.lit(mark), gram))


def _with_grams(parts: DataFrame, out: str) -> DataFrame:
    return parts.withColumn(out, F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def seed_urls(spark) -> DataFrame:
    """(url, blocked): the labelled URLs above."""
    rows = [(f"http://{u}", blocked) for blocked, urls in ((1, BLOCKED_URLS), (0, ALLOWED_URLS)) for u in urls]
    return spark.createDataFrame(rows, "url string, blocked int").coalesce(1)


def fit_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """Fit the model on a table of URLs and whether they are blocked (1 or 0; null labels are left out)."""
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("_label"))
    rows = _with_grams(with_url_parts(rows), "_grams").select("_label", "_grams")
    return Pipeline(
        stages=[
            HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_counts"),
            LogisticRegression(
                featuresCol="_counts",
                labelCol="_label",
                maxIter=30,
                regParam=0.001,
                standardization=False,
                rawPredictionCol="_raw",
                probabilityCol="_probability",
                predictionCol="_class",
            ),
        ]
    ).fit(rows)


def _rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule, as (size, blocks, name, verdict); null without one.  Blocking wins ties."""
    fitting = [
        F.when(
            (F.concat(F.lit("."), host).endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.name)).alias("size"),
                F.lit(r.verdict == "block").alias("blocks"),
                F.lit(r.name).alias("name"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<name:string,verdict:string>")


def judge_urls(urls: DataFrame, model: PipelineModel, rules: Sequence[UrlRule] = (), url_col: str = "url") -> DataFrame:
    """``urls`` with host, path, rule, verdict and block_score.

    ``rule`` names the longest rule that fits, null without one; ``verdict`` is
    allow or block: the rule's, or else the model's.  ``block_score`` is the
    model's probability that the URL is to be blocked, whatever the rules say.
    URLs that are null, empty or without a host are judged by the model, on
    empty parts.  Repeated rows stay.  Other columns are kept, and those with
    the names of the new ones are replaced.  ``rules`` are few: each becomes an
    expression of its own.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    # The model adds columns of fixed names, so the caller's own travel in one struct.
    packed = urls.select(F.struct(*[F.col(c) for c in kept]).alias("_row"), F.col(url_col).alias("url"))
    parts = with_url_parts(packed).withColumn("_rule", _rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(_with_grams(parts, "_grams")).withColumn("block_score", vector_to_array("_probability")[1])
    own = F.when(F.col("block_score") >= BLOCK_FROM, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        *[F.col("_row")[c].alias(c) for c in kept],
        "host",
        "path",
        F.col("_rule")["name"].alias("rule"),
        F.coalesce(F.col("_rule")["verdict"], own).alias("verdict"),
        "block_score",
    )
