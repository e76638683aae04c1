"""Supplier records that probably belong to one firm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHONE_DIGITS = 10  # without the country code


def _compact(column: str) -> Column:
    """Lower-case letters and digits only."""
    return F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]+", "")


def _with_slips(text: Column) -> Column:
    """Hashes of a short text and of all versions without one of its characters.

    Texts that differ by one character, or by one more or less, share a hash.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.when(F.length(text) > 1, F.concat(F.array(F.xxhash64(text)), shorter))


def _with_words_missing(text: Column) -> Column:
    """Hashes of a set of words, and of the set without one of them, in any order."""
    words = F.transform(F.array_distinct(F.filter(
        F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")), lambda w: F.xxhash64(w))
    whole = F.aggregate(words, F.lit(0).cast("long"), lambda a, w: a.bitwiseXOR(w))
    fewer = F.transform(words, lambda w: whole.bitwiseXOR(w))
    return F.when(F.size(words) == 1, F.array(whole)).when(
        F.size(words) > 1, F.concat(F.array(whole), fewer))


def _shared_values(suppliers: DataFrame) -> DataFrame:
    """Values that several suppliers have: ``s_suppkey``, ``field``, ``value``, ``holders``."""
    digits = F.regexp_replace("s_phone", r"[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    keys = suppliers.select("s_suppkey", F.explode(F.create_map(
        F.lit("name"), _with_slips(_compact("s_name")),
        F.lit("address"), _with_words_missing(F.col("s_address")),
        F.lit("phone"), _with_slips(phone))).alias("field", "values"))
    keys = keys.select("s_suppkey", "field", F.explode("values").alias("value")).distinct()
    holders = keys.groupBy("field", "value").agg(F.count("*").alias("holders"))
    return keys.join(holders.where("holders > 1"), ["field", "value"])


def same_firm(suppliers: DataFrame, rarity: float = 0.5, together: float = 0.8) -> DataFrame:
    """Group suppliers by firm: ``s_suppkey``, ``firm_key`` (its least key), ``firm_suppliers``.

    Names and phone numbers agree if they differ by one character at most, and
    addresses if they differ by one word.  Suppliers are one firm if they agree
    in two fields and this can't well be chance.  So both values must be rare:
    the product of their numbers of holders is at most the number of all
    suppliers to the power ``rarity``.  Or they belong together, as in a firm
    with many entries: of the holders of either, the share ``together`` has both.
    All who share two such values are joined to the first of them, so a frequent
    value never leads to pairs.  Missing and empty fields agree with none.
    """
    values = _shared_values(suppliers).checkpoint()
    total = suppliers.agg(F.count_distinct("s_suppkey")).first()[0]
    a, b = ([F.col(c).alias(f"{c}_{side}") for c in ("field", "value", "holders")]
            for side in "ab")
    both = values.select("s_suppkey", *a).join(values.select("s_suppkey", *b), "s_suppkey").where(
        "field_a < field_b")
    pair = ["field_a", "value_a", "field_b", "value_b"]
    rare = F.col("holders_a") * F.col("holders_b") <= total ** rarity
    proven = both.groupBy(*pair, "holders_a", "holders_b").agg(F.count("*").alias("both")).where(
        (F.col("both") > 1) & (
            rare | (F.col("both") >= together * F.greatest("holders_a", "holders_b"))))
    members = both.join(proven.select(*pair), pair).select(
        "s_suppkey", F.xxhash64(*pair).alias("group")).checkpoint()

    # Every supplier takes the least key of its groups until none changes.
    firms = members.select("s_suppkey", F.col("s_suppkey").alias("firm_key")).distinct()
    changed = True
    while changed:
        known = members.join(firms, "s_suppkey")
        least = known.groupBy("group").agg(F.min("firm_key").alias("least"))
        firms = known.join(least, "group").groupBy("s_suppkey").agg(
            F.min("least").alias("firm_key"), F.max("firm_key").alias("before")).checkpoint()
        changed = not firms.where("firm_key < before").isEmpty()
        firms = firms.drop("before")
    found = suppliers.select("s_suppkey").distinct().join(firms, "s_suppkey", "left").select(
        "s_suppkey", F.coalesce("firm_key", "s_suppkey").alias("firm_key"))
    sizes = found.groupBy("firm_key").agg(F.count("*").alias("firm_suppliers"))
    return found.join(sizes, "firm_key").select("s_suppkey", "firm_key", "firm_suppliers")
