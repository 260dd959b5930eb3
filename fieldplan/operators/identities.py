"""Finding accounts that are probably one clinic under several numbers.

Two names are alike if at most one character is inserted, deleted or replaced.
Comparing all names of a territory grows with their square; looking up shortened
names does not.  Leaving out the character at one place gives the same rest for
all names that differ only there, so they are linked through that rest.  A name
that equals another name's rest lacks just one character.  Nothing else is alike,
so no distance is ever computed.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldplan.functions.components import smallest_reachable
from fieldplan.session import stored

OLD_NAME = re.compile(r"\s*\(old name\)\s*$")


def plain_name(name: str | None) -> str:
    """The name without what never tells clinics apart: case, kind of accents, extra white space, a final "(old name)"."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name or "").casefold())
    return OLD_NAME.sub("", " ".join(folded.split()))


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def links(names: DataFrame) -> DataFrame:
    """Links ``a, b`` between accounts with the same or nearly the same name in one territory.

    ``names`` has ``account_id, territory_code, name``.  Each group of alike names is linked to its smallest account.
    """
    known = stored(names.groupBy("territory_code", "name").agg(F.min("account_id").alias("first")), "distinct_names")
    place = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    shorter = known.select("territory_code", "name", "first", place).withColumn(
        "rest", F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))
    )
    shorter = stored(shorter.select("territory_code", "rest", "place", "first"), "shorter_names")
    same = names.join(known, ["territory_code", "name"]).select(F.col("first").alias("a"), F.col("account_id").alias("b"))
    around = shorter.groupBy("territory_code", "rest", "place").agg(F.min("first").alias("least"), F.count("*").alias("n")).filter("n > 1")
    replaced = shorter.join(around, ["territory_code", "rest", "place"]).select("least", "first")
    inserted = shorter.join(known.select("territory_code", F.col("name").alias("rest"), F.col("first").alias("other")), ["territory_code", "rest"])
    return same.union(replaced).union(inserted.select("first", "other")).filter("a != b").distinct()


def account_identities(directory: DataFrame) -> DataFrame:
    """One row per account: ``identity``, the smallest account of its clinic, and how many ``accounts`` that clinic has.

    Rows without a territory, or whose name has nothing left, link to no other account.
    """
    names = directory.select("account_id", "territory_code", plain_names("account_name").alias("name"))
    names = stored(names.filter("name != '' AND territory_code IS NOT NULL").distinct(), "plain_names")
    reached = smallest_reachable(links(names)).withColumnRenamed("node", "account_id")
    accounts = directory.select("account_id").distinct().join(reached, "account_id", "left")
    found = stored(accounts.select("account_id", F.coalesce("component", "account_id").alias("identity")), "identities")
    sizes = found.groupBy("identity").agg(F.count("*").alias("accounts"))
    return found.join(sizes, "identity").select("account_id", "identity", "accounts")
