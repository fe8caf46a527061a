"""Person jobs against brute-force versions and exact round trips."""

from pyspark.sql import functions as F

from feedflow.functions.text import trim_spaces
from feedflow.operators import people as ops
from feedflow.sources.tables import read_tables

from .conftest import data_dir


def test_candidates_equal_all_pairs_per_block(spark):
    folder = data_dir("sf0.01")
    ind = read_tables(spark, folder).individuals
    fast = ops.candidate_pairs(ind)

    def side(tag):
        return ind.select(
            F.col("individual_id").alias(f"id_{tag}"),
            "date_of_birth",
            F.upper("sex_at_birth").alias("sex"),
            F.lower(trim_spaces(F.col("first_name"))).alias(f"f_{tag}"),
            F.lower(trim_spaces(F.col("last_name"))).alias(f"l_{tag}"),
        )

    # Brute force for the test only: every pair inside a (birth date, sex) block.
    slow = (
        side("a").join(side("b"), ["date_of_birth", "sex"])
        .where(F.col("id_a") < F.col("id_b"))
        .where(F.levenshtein("f_a", "f_b") + F.levenshtein("l_a", "l_b") <= 2)
        .select("id_a", "id_b")
    )
    assert sorted(tuple(r) for r in fast.select("individual_id_a", "individual_id_b").collect()) == sorted(
        tuple(r) for r in slow.collect()
    )


def test_components_on_a_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 11)], "individual_id long")
    edges = [(5, 4), (4, 3), (3, 2), (8, 9), (10, 9)]  # a chain, a star, loners 1, 6, 7
    links = spark.createDataFrame(edges, "individual_id_a long, individual_id_b long")
    got = {r.node: r.label for r in ops.connected_components(spark, nodes, links).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 6, 7: 7, 8: 8, 9: 8, 10: 8}


def test_encryption_round_trip(spark):
    folder = data_dir("sf0.001")
    key = F.unhex(F.lit("000102030405060708090a0b0c0d0e0f101112131415161718191a1b1c1d1e1f"))
    ind = read_tables(spark, folder).individuals
    enc = ops.encrypt_people(ind, key)
    assert enc.where(F.col("first_name") == ind.first().first_name).count() == 0
    back = ops.decrypt_people(enc, key).select(ind.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ind.collect()))
