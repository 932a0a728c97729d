"""Identity resolution: find customer accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import distinct_keys, lookup_join

PLACEHOLDER_EMAIL = "none@mail.example"
NAME_AND_ADDRESS = ("first_name", "last_name", "street_address", "postal_code")


def resolve_identities(users: DataFrame) -> DataFrame:
    """Cluster raw accounts into connected components, matching on email or on name and address.

    Accounts that share a match key are linked to their minimum account ID rather than pairwise,
    so even a key shared by millions of accounts produces only one edge per account.
    """
    match_keys = _build_match_keys(users)
    id_ranges = match_keys.groupBy("clue").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    edges = lookup_join(
        match_keys, id_ranges.filter("first_id < last_id"), "clue"
    ).select("id", "first_id")
    roots = connected_components(edges).toDF("customer_key", "root")

    accounts = distinct_keys(users, "id", "customer_key").join(
        roots, "customer_key", "left"
    )
    accounts = accounts.select(
        "customer_key", coalesce("root", "customer_key").alias("person_key")
    )
    cluster_sizes = roots.groupBy(col("root").alias("person_key")).agg(
        (count("*") + 1).alias("account_count")
    )
    return lookup_join(accounts, cluster_sizes, "person_key", "left").fillna(
        1, "account_count"
    )


def _build_match_keys(users: DataFrame) -> DataFrame:
    """Return ``(id, clue)`` rows. The match key ``clue`` is an array of normalized values, keeping fields separate."""
    email_key = array(nullif(_normalize("email"), lit(PLACEHOLDER_EMAIL)))
    address_key = array(*map(_normalize, NAME_AND_ADDRESS))
    return users.select(
        "id", explode(array(email_key, address_key)).alias("clue")
    ).filter(forall("clue", isnotnull))


def _normalize(name: str) -> Column:
    return when(trim(name) != "", lower(trim(name)))
