"""Lines that an account has never bought, but accounts with the same lines usually buy.

Rules "who buys X also buys y" come from frequent item sets.  A rule is dropped if
X without one of its lines leads to y at least as often: whoever owns X owns that
part too.  What is left is matched with the distinct sets of lines that accounts
own, not with every account.  They meet by the two rarest lines of X, which few
sets hold.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.functions.numeric import exact_sum
from fieldplan.session import stored

#: Stands between owners, category and species in a line's name; no text holds it.
SEPARATOR = "\x00"


def owned_lines(series_months: DataFrame) -> DataFrame:
    """``account_id, lines``: the lines an account has bought more of than it returned, the rarest first."""
    totals = series_months.filter("category IS NOT NULL AND species IS NOT NULL").groupBy("account_id", "category", "species").agg(
        exact_sum("sales").alias("sales")
    )
    bought = totals.filter("sales > 0")
    owners = bought.groupBy("category", "species").agg(F.count("*").alias("owners"))
    line = F.concat_ws(SEPARATOR, F.lpad(F.col("owners").cast("string"), 19, "0"), "category", "species")
    return bought.join(owners, ["category", "species"]).groupBy("account_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))


def line_rules(owned: DataFrame, min_accounts: int = 10, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """``antecedent, line, confidence, support`` of the rules that no simpler rule replaces."""
    total = owned.count()
    least = max(min_accounts / max(total, 1), min_support)
    # A little below the limit, then exactly: the share of a whole number of accounts may round up.
    growth = FPGrowth(itemsCol="lines", minSupport=min(least * (1 - 1e-9), 1.0), minConfidence=min_confidence)
    rules = growth.fit(owned).associationRules.filter(F.round(F.col("support") * total) >= least * total - 1e-6)
    rules = stored(rules.select("antecedent", F.col("consequent")[0].alias("line"), "confidence", "support"), "rules")
    shorter = F.explode(F.transform("antecedent", lambda one: F.array_sort(F.array_remove("antecedent", one))))
    simpler = rules.select(F.array_sort("antecedent").alias("part"), "line", F.col("confidence").alias("enough"))
    replaced = rules.select("antecedent", "line", "confidence", shorter.alias("part")).join(simpler, ["part", "line"]).filter("enough >= confidence")
    return stored(rules.join(replaced.select("antecedent", "line").distinct(), ["antecedent", "line"], "left_anti"), "useful_rules")


def next_line_rules(series_months: DataFrame, min_accounts: int = 10, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """One row per account and suggested line, with the best rule that leads to it."""
    owned = stored(owned_lines(series_months), "owned_lines")
    rules = line_rules(owned, min_accounts, min_support, min_confidence)
    in_order = F.array_sort("antecedent")
    rules = rules.withColumns({"one": in_order[0], "two": F.coalesce(F.get(in_order, F.lit(1)), F.lit(""))})
    singles = owned.select("lines").distinct().withColumn("one", F.explode("lines"))
    pairs = singles.withColumn("two", F.explode(F.filter(F.array_append("lines", F.lit("")), lambda two: (two > F.col("one")) | (two == ""))))
    fits = (F.size(F.array_except("antecedent", "lines")) == 0) & ~F.array_contains("lines", F.col("line"))
    best = pairs.join(rules, ["one", "two"]).filter(fits).groupBy("lines", "line").agg(
        F.max(F.struct("confidence", "support", "antecedent")).alias("rule")
    )
    part = lambda i, line="line": F.split_part(line, F.lit(SEPARATOR), F.lit(i))
    shown = lambda line: F.concat(part(2, line), F.lit(" / "), part(3, line))
    return owned.join(best, "lines").select(
        "account_id", part(2).alias("category"), part(3).alias("species"), "rule.confidence", "rule.support",
        F.transform("rule.antecedent", shown).alias("because"),
    )
