"""Approximate and graph queries checked against exact or brute-force answers."""

import math
import random


from feedline.plans import movies, reviews, temperatures, text
from feedline.sources.landing import read_landing
from tests.conftest import landing_rows


def _exact_counts(spark, root):
    return {r.token: r.n for r in text.count_tokens(read_landing(spark, root, "raw_text")).collect()}


def test_distinct_estimates_within_two_percent(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        root = f"{data_dir}/{sf}"
        lines = read_landing(spark, root, "raw_text")
        exact = text.count_tokens(lines).count()
        est = text.estimate_distinct_tokens(lines).first().distinct_tokens
        assert abs(est - exact) <= 0.02 * exact
        rv = read_landing(spark, root, "raw_reviews")
        exact_users = reviews.count_per_user(rv).count()
        est_users = reviews.estimate_distinct_users(rv).first().distinct_users
        assert abs(est_users - exact_users) <= 0.02 * exact_users


def test_sketch_counts_bound_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = _exact_counts(spark, root)
    total = sum(exact.values())
    est = {r.token: r.n_est for r in text.sketched_token_counts(read_landing(spark, root, "raw_text")).collect()}
    assert set(est) == set(exact)
    assert all(exact[t] <= est[t] for t in exact)
    close = sum(1 for t in exact if est[t] <= exact[t] + 0.001 * total)
    assert close >= 0.99 * len(exact)


def test_top_tokens_meet_the_error_bounds(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        root = f"{data_dir}/{sf}"
        exact = _exact_counts(spark, root)
        total = sum(exact.values())
        k = 20
        kth = sorted(exact.values(), reverse=True)[k - 1]
        got = {r.token: r.n_est for r in text.approximate_top_tokens(read_landing(spark, root, "raw_text"), k).collect()}
        assert len(got) == min(k, len(exact))
        assert all(abs(got[t] - exact[t]) <= 0.001 * total for t in got)
        assert all(t in got for t, n in exact.items() if n > kth + 0.002 * total)
        assert all(exact[t] >= kth - 0.002 * total for t in got)


def test_top_tokens_small_input_is_exact(spark):
    lines = landing_rows(spark, ["a b a c", "d a b"])
    got = sorted(tuple(r) for r in text.approximate_top_tokens(lines, k=20).collect())
    assert got == [("a", 3), ("b", 2), ("c", 1), ("d", 1)]


def test_temperature_quantiles_have_bounded_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = read_landing(spark, root, "raw_temperatures")
    values = {}
    for r in temperatures.usable_readings(lines).select("year", "temperature").collect():
        values.setdefault(r.year, []).append(r.temperature)
    for r in temperatures.yearly_quantiles(lines).collect():
        vals = sorted(values[r.year])
        n = len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_is_repeatable_sub_multiset_of_right_size(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = read_landing(spark, root, "raw_reviews")
    n = df.count()
    first = reviews.sample_file_rows(df, 0.01, seed=5).collect()
    again = reviews.sample_file_rows(df, 0.01, seed=5).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    assert abs(len(first) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    counts = {}
    for row in df.collect():
        counts[tuple(row)] = counts.get(tuple(row), 0) + 1
    for row in first:
        counts[tuple(row)] -= 1
        assert counts[tuple(row)] >= 0


def _brute_components(tag_sets):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tags in tag_sets:
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    return {t: min(members) for members in groups.values() for t in members}


def test_genre_components_match_union_find(spark):
    rng = random.Random(3)
    pool = [f"T{i:02d}" for i in range(30)] + ["drama", "Drama", " Drama"]
    lines = []
    for i in range(300):
        tags = rng.sample(pool, rng.randint(0, 3))
        lines.append(f"Title {i},{i},{'|'.join(tags)},1999")
    lines += ["Short,1", "Only,2,Solo", "Blank,3,,2000", None]
    df = landing_rows(spark, lines)
    got = {r.tag: r.component for r in movies.tag_components(df).collect()}
    tag_sets = [
        sorted({t.strip() for t in line.split(",")[2].split("|")} - {""})
        for line in lines
        if line and len(line.rstrip(",").split(",")) >= 3
    ]
    assert got == _brute_components(tag_sets)


def test_case_folding_matches_full_lower_case_mapping(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        lines = read_landing(spark, f"{data_dir}/{sf}", "raw_text")
        expected = {}
        for token, n in _exact_counts(spark, f"{data_dir}/{sf}").items():
            expected[token.lower()] = expected.get(token.lower(), 0) + n
        got = {r.token: r.n for r in text.count_tokens_case_folded(lines).collect()}
        assert got == expected


def test_case_folding_ignores_input_case(spark):
    lower = landing_rows(spark, ["the cat", "The CAT sat", "ΟΔΟΣ οδος"])
    upper = landing_rows(spark, ["THE CAT", "the cat SAT", "οδος ΟΔΟΣ"])
    fold = text.count_tokens_case_folded
    assert sorted(map(tuple, fold(lower).collect())) == sorted(map(tuple, fold(upper).collect()))


def test_top_tokens_on_flat_counts_still_return_k_rows(spark):
    from feedline.operators.sketches import frequent_items

    words = [f"w{i}" for i in range(500)]
    df = spark.createDataFrame([(w,) for w in words * 3], "item STRING").repartition(2)
    got = frequent_items(df, "item", capacity=50).collect()
    assert len(got) >= 50
    assert all(0 <= r.n_est <= 3 for r in got)
    lines = landing_rows(spark, [" ".join(words)] * 2)
    assert text.approximate_top_tokens(lines, k=20, capacity=30).count() == 20
