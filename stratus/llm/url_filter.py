"""URL filter: host and path rules first, then a logistic regression on character n-grams.

A rule such as ``example.com/de/`` names a host and the start of a path. It fits
that host and all its subdomains, and the longest rule that fits decides. Other
URLs are judged by a model over hashed n-grams of host and path, trained from a
small labelled table of URLs.

A URL without ``://``, and NULL, has an empty host and path; such URLs are allowed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SIZES = (3, 4, 5)
UNWANTED_SHARE = 0.25  # expected among URLs without a rule; the training table holds far more

# Training table. Invented URLs of hosts that are unwanted as text sources:
# gambling, adult pages, dubious medicine and credit, fake goods and pirated downloads.
UNWANTED = (
    "casino-royal.example/slots", "best-casino.example/bonus", "grandcasino.example/play?id=4", "my-casino.example/jackpot",
    "online-poker.example/table/3", "pokerroom.example/", "sportsbetting.example/odds", "betting-tips.example/today/1",
    "win-jackpot.example/spin", "jackpotcity.example/deposit", "lucky-slots.example/free", "slotmachines.example/bonus",
    "roulette-live.example/tables", "blackjack.example/casino/vip", "adult-videos.example/watch/9", "adultcams.example/live",
    "xxx-clips.example/", "hot-porn.example/video/2", "porntube.example/new", "free-porn.example/xxx/7",
    "sexy-dates.example/join", "sexcams.example/room", "nude-girls.example/gallery", "escorts.example/sexy/12",
    "viagra-shop.example/order", "buy-viagra.example/", "cialis-online.example/viagra", "diet-miracle.example/weight-loss",
    "payday-loans.example/apply", "fastloans.example/cash", "cash-loans.example/no-credit-check", "crack-download.example/keygen",
    "warez.example/crack/serial", "torrent-movies.example/download", "freetorrents.example/get", "replica-watches.example/sale",
    "fake-rolex.example/replica", "replicabags.example/outlet",
)
# Invented URLs of ordinary sites. Numbers stand in both lists and language folders in neither, so that they tell nothing.
WANTED = (
    "www.city-news.example/politics/12", "news.example/world/budget-vote", "blog.garden.example/roses.html", "www.university.example/physics",
    "library.example/catalogue/7", "docs.software.example/guide/install", "www.museum.example/exhibits?page=2", "weather.example/today",
    "recipes.example/soup/onion", "forum.cyclists.example/thread/88", "www.hospital.example/visitors", "books.example/novels/5",
    "travel.example/paris", "www.townhall.example/termine/2021", "history.example/romans.html", "blog.kitchen.example/bread",
    "science.example/articles/19", "www.school.example/timetable", "maps.example/region/north", "music.example/concerts/2",
    "www.parliament.example/debates", "encyclopedia.example/wiki/river", "radio.example/programme", "trains.example/station/4",
    "www.theatre.example/obras", "health.example/sleep", "blog.math.example/proofs/6", "www.farmers.example/market",
    "film.example/reviews/31", "www.charity.example/about", "opendata.example/tables/8", "football.example/results/2",
    "art.example/painters", "astronomy.example/telescopes/first-light", "www.bakery.example/opening-hours", "law.example/court/rulings/1998",
    "birds.example/species/heron", "chess.example/openings", "www.gardeners.example/forum/soil", "languages.example/grammar/verbs",
)


def grams(host: str, path: str) -> list[int]:
    """Hashed character n-grams; those of host and path never share a name."""
    out = []
    for side, text in (("h", f".{host}."), ("p", path)):
        out += [zlib.crc32((side + text[i : i + n]).encode()) % BUCKETS for n in SIZES for i in range(len(text) - n + 1)]
    return out


def fit_urls(unwanted: Sequence[str] = UNWANTED, wanted: Sequence[str] = WANTED, steps: int = 300) -> np.ndarray:
    """Weights by bucket, the bias last, from URLs without their scheme; the bias allows for ``UNWANTED_SHARE``."""
    rows = [grams(*(u.partition("/")[0], "/" + u.partition("/")[2])) for u in (*unwanted, *wanted)]
    x = np.zeros((len(rows), BUCKETS + 1))
    for i, row in enumerate(rows):
        np.add.at(x[i], row, 1 / np.sqrt(len(row) or 1))
    x[:, -1] = 1
    y, w = np.repeat([1.0, 0.0], [len(unwanted), len(wanted)]), np.zeros(BUCKETS + 1)
    for _ in range(steps):
        w -= 0.5 * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) * 10 + 1e-3 * w)
    w[-1] += np.log(UNWANTED_SHARE / (1 - UNWANTED_SHARE)) - np.log(len(unwanted) / len(wanted))
    return w


def rule_of(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits host and path, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge(urls: DataFrame, rules: dict[str, str], weights: np.ndarray | None = None, column: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict, unwanted`` to every URL, replacing columns of those names.

    ``rules`` maps a rule to ``allow`` or ``block``. ``unwanted`` is the model's
    probability; without a rule, 0.5 or more blocks.
    """
    learned = fit_urls() if weights is None else weights
    url = F.coalesce(F.col(column), F.lit(""))
    part = lambda n: F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", n)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

    @F.pandas_udf("double")
    def unwanted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            rows = [grams(h, p) for h, p in zip(hosts, paths, strict=True)]
            raw = [learned[r].sum() / np.sqrt(len(r) or 1) + learned[-1] for r in rows]
            yield pd.Series(1 / (1 + np.exp(-np.array(raw, dtype=float))))

    parts = urls.withColumns({"host": F.translate(part(1), upper, lower), "path": part(2)})
    scored = parts.withColumns({"rule": rule_of(F.col("host"), F.col("path"), list(rules)), "unwanted": unwanted("host", "path")})
    verdict = F.when((F.col("unwanted") >= 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return scored.withColumn("verdict", verdict)
