"""Person-level operators: masking, encryption, fuzzy matching and clustering.

Fuzzy matching never compares all pairs inside a block. Two people are
candidates when they share birth date and sex and their first and last names
are within a total Levenshtein distance of 2. Cut one full name into three
segments: two edits leave one of them untouched, and in the other name it
stands at most two places away. So each person gives three keys for its own
segments and twelve for the places where a shorter or equally long name's
segments could be. An equi-join on these keys finds the pairs, and the exact
distance then decides. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.text import trim_spaces
from feedflow.operators.components import components
from feedflow.session import ensure_checkpoint_dir

MAX_NAME_DISTANCE = 2


def _norm(col: str) -> Column:
    return F.lower(trim_spaces(F.col(col)))


def mask_people(people: DataFrame) -> DataFrame:
    """Initials and stars for names, birth year only, no street address, 3-digit zip."""

    def masked(col: str) -> Column:
        c = F.col(col)
        return F.when(
            c.isNotNull(),
            F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), F.greatest(F.length(c) - 1, F.lit(0)))),
        )

    return people.select(
        "individual_id",
        masked("first_name").alias("first_name"),
        masked("last_name").alias("last_name"),
        F.year("date_of_birth").cast("int").alias("birth_year"),
        "sex_at_birth",
        "address_city",
        "address_state",
        F.substring("address_zip", 1, 3).alias("address_zip"),
    )


ENCRYPTED_COLUMNS = (
    "first_name",
    "middle_initial",
    "last_name",
    "date_of_birth",
    "address_line1",
    "address_line2",
    "address_zip",
)


def encrypt_people(people: DataFrame, key: Column) -> DataFrame:
    """AES-GCM encrypt identifying columns (base64 text); the rest stays readable."""
    encrypted = [
        F.base64(F.aes_encrypt(F.col(c).cast("string"), key, F.lit("GCM"))).alias(c)
        for c in ENCRYPTED_COLUMNS
    ]
    return people.select(
        "individual_id", *encrypted, "sex_at_birth", "address_city", "address_state"
    )


def decrypt_people(encrypted: DataFrame, key: Column) -> DataFrame:
    """Inverse of :func:`encrypt_people` for holders of the key."""
    plain = {
        c: F.aes_decrypt(F.unbase64(F.col(c)), key, F.lit("GCM")).cast("string") for c in ENCRYPTED_COLUMNS
    }
    plain["date_of_birth"] = plain["date_of_birth"].cast("date")
    return encrypted.select(
        "individual_id", *[v.alias(k) for k, v in plain.items()], "sex_at_birth", "address_city", "address_state"
    )


def _segments(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of the three segments of a name of ``length`` characters."""
    part = F.floor(length / 3).cast("int")
    return [(F.lit(0), part), (part, part), (2 * part, length - 2 * part)]


def _key(length: Column, number: int, name: Column, start: Column, size: Column) -> Column:
    """A hashed key; equal hashes of different segments only add a pair for the exact check."""
    return F.when(start >= 0, F.xxhash64(length, F.lit(number), F.substring(name, start + 1, size)))


def own_keys(name: Column) -> Column:
    """Keys of the three segments of a name."""
    n = F.length(name)
    return F.array(*(_key(n, k, name, start, size) for k, (start, size) in enumerate(_segments(n))))


def sought_keys(name: Column) -> Column:
    """Keys under which names up to two characters shorter, and two edits away, have a segment.

    If the second segment moved by more than one place, or the third by other than the difference in
    length, then an earlier or later segment is untouched and finds the pair.
    """
    keys = []
    for shorter in range(MAX_NAME_DISTANCE + 1):
        n = F.length(name) - shorter
        first, second, third = _segments(n)
        keys.append(_key(n, 0, name, *first))
        keys += [_key(n, 1, name, second[0] + move, second[1]) for move in range(max(-1, shorter - 1), min(1, shorter + 1) + 1)]
        keys.append(_key(n, 2, name, third[0] + shorter, third[1]))
    return F.array_distinct(F.filter(F.array(*keys), lambda k: k.isNotNull()))


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs (a < b) with equal birth date and sex and name distance <= 2."""
    base = people.select(
        "individual_id",
        "date_of_birth",
        F.upper("sex_at_birth").alias("_sex"),
        _norm("first_name").alias("_first"),
        _norm("last_name").alias("_last"),
        "address_line1",
        "address_city",
        "address_zip",
    ).where(F.col("date_of_birth").isNotNull() & F.col("_first").isNotNull() & F.col("_last").isNotNull())
    name = F.concat("_first", F.lit("\n"), "_last")
    own = base.select(F.col("individual_id").alias("_own"), "date_of_birth", "_sex", F.explode(own_keys(name)).alias("_k"))
    sought = base.select(F.col("individual_id").alias("_other"), "date_of_birth", "_sex", F.explode(sought_keys(name)).alias("_k"))
    pairs = (
        own.join(sought, ["date_of_birth", "_sex", "_k"])
        .where("_own <> _other")
        .select(F.least("_own", "_other").alias("individual_id_a"), F.greatest("_own", "_other").alias("individual_id_b"))
        .distinct()
    )
    pa = base.select(*[F.col(c).alias(f"{c}_a") for c in base.columns])
    pb = base.select(*[F.col(c).alias(f"{c}_b") for c in base.columns])

    def same(c: str) -> Column:
        return F.col(f"{c}_a").isNotNull() & F.col(f"{c}_b").isNotNull() & (F.col(f"{c}_a") == F.col(f"{c}_b"))

    return (
        pairs.join(pa, "individual_id_a")
        .join(pb, "individual_id_b")
        .withColumn("name_distance", name_distance("a", "b"))
        .where(F.col("name_distance") <= MAX_NAME_DISTANCE)
        .select(
            "individual_id_a",
            "individual_id_b",
            "name_distance",
            (same("address_line1") & same("address_city") & same("address_zip")).alias("same_address"),
        )
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Latest verdict per unordered pair (largest reviewed_at, then review_id)."""
    pairs = reviews.select(
        F.least("individual_id_a", "individual_id_b").alias("individual_id_a"),
        F.greatest("individual_id_a", "individual_id_b").alias("individual_id_b"),
        "is_same_person",
        "reviewed_at",
        "review_id",
    )
    return pairs.groupBy("individual_id_a", "individual_id_b").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("is_same_person").cast("long")).alias("n_same"),
        F.max_by("is_same_person", F.struct("reviewed_at", "review_id")).alias("latest_verdict"),
        F.max("reviewed_at").alias("latest_reviewed_at"),
    )


def review_conflicts(reviews: DataFrame) -> DataFrame:
    """Pairs reviewed more than once with both verdicts."""
    latest = latest_reviews(reviews)
    return latest.where((F.col("n_same") > 0) & (F.col("n_same") < F.col("n_reviews"))).select(
        "individual_id_a", "individual_id_b", "n_reviews", "n_same", "latest_verdict"
    )


def match_links(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Links: candidates plus pairs last reviewed as same, minus pairs last reviewed as different."""
    latest = latest_reviews(reviews).select("individual_id_a", "individual_id_b", "latest_verdict")
    cand = candidates.select("individual_id_a", "individual_id_b")
    reviewed_same = latest.where("latest_verdict").select("individual_id_a", "individual_id_b")
    rejected = latest.where(~F.col("latest_verdict")).select("individual_id_a", "individual_id_b")
    return (
        cand.unionByName(reviewed_same)
        .distinct()
        .join(rejected, ["individual_id_a", "individual_id_b"], "left_anti")
    )


def name_distance(a: str, b: str) -> Column:
    """Edits between the first names plus those between the last names of ``_first`` and ``_last``."""
    return (F.levenshtein(f"_first_{a}", f"_first_{b}") + F.levenshtein(f"_last_{a}", f"_last_{b}")).cast("int")


def address_pairs(people: DataFrame) -> DataFrame:
    """Pairs (a < b) with one address and birth year but different birth dates."""

    def same_text(col: str) -> Column:
        text = _norm(col)
        return F.when(text != "", text)

    base = people.select(
        "individual_id",
        "date_of_birth",
        F.coalesce(_norm("first_name"), F.lit("")).alias("_first"),
        F.coalesce(_norm("last_name"), F.lit("")).alias("_last"),
        F.year("date_of_birth").alias("_year"),
        *(same_text(c).alias(f"_{c}") for c in ("address_line1", "address_city", "address_zip")),
    ).dropna()
    shared = ["_year", "_address_line1", "_address_city", "_address_zip"]
    a, b = (base.select(*shared, *(F.col(c).alias(f"{c}_{tag}") for c in ("individual_id", "date_of_birth", "_first", "_last"))) for tag in "ab")
    return (
        a.join(b, shared)
        .where("individual_id_a < individual_id_b AND date_of_birth_a <> date_of_birth_b")
        .select("individual_id_a", "individual_id_b", "date_of_birth_a", "date_of_birth_b", name_distance("a", "b").alias("name_distance"))
    )


def connected_components(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest id of its component; only linked nodes take part in the search."""
    ensure_checkpoint_dir(spark)
    found = components(links.select(F.col("individual_id_a").alias("a"), F.col("individual_id_b").alias("b")))
    ids = nodes.select(F.col("individual_id").alias("node"))
    return ids.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
