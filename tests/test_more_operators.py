"""Column helpers, text groups, join patterns and MERGE against DuckDB or brute force."""

import os
import re

import pytest
from pyspark.sql import functions as F

from larkspur.functions import columns as cols
from larkspur.operators import changes, joins, text_groups
from larkspur.operators.relational import nearest_k
from larkspur.sources.tables import read_table
from tests.compare import assert_same, data_dir, duck

BASES = ["sf0.01", "odd"]


@pytest.mark.parametrize("base", BASES)
def test_word_count_and_anagram_groups(spark, base):
    b = data_dir(base)
    ev = read_table(spark, b, "web_events")
    got = text_groups.word_count(ev.select(F.regexp_replace("page_url", "[/?=&_]", " ").alias("t")), "t")
    sql = r"""SELECT w, count(*) FROM (SELECT unnest(regexp_split_to_array(trim(lower(regexp_replace(
                  regexp_replace(page_url, '[/?=&_]', ' ', 'g'), '[!-/:-@\[-`{-~]', '', 'g'))), '\s+')) w
              FROM web_events) WHERE w <> '' GROUP BY 1"""
    assert_same(got, duck(b), sql)
    got = text_groups.signature_groups(read_table(spark, b, "members"), "country")
    sql = """SELECT array_to_string(list_sort(string_split(country, '')), ''), list_sort(list(country)), count(*)
             FROM (SELECT DISTINCT country FROM members WHERE country IS NOT NULL) GROUP BY 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_common_prefix_matches_brute_force(spark, base):
    b = data_dir(base)
    ev = read_table(spark, b, "web_events").select("device", "page_url")
    got = {r["device"]: r["prefix"] for r in text_groups.common_prefix(ev, ["device"], "page_url").collect()}
    want = {}
    for device, url in ev.collect():
        if url is None:
            continue
        want[device] = url if device not in want else os.path.commonprefix([want[device], url])
    assert got == want


@pytest.mark.parametrize("base", BASES)
def test_column_helpers(spark, base):
    b = data_dir(base)
    m = read_table(spark, b, "members").select("member_id", "country", "city", "email")
    got = m.select("member_id", cols.safe_ratio("member_id", F.length("country"), 100.0, 2).alias("r"))
    sql = "SELECT member_id, round(CASE WHEN length(country) = 0 THEN NULL ELSE member_id * 100.0 / length(country) END, 2) FROM members"
    assert_same(got, duck(b), sql)
    got = cols.explode_list(m.select("member_id", F.concat_ws(", ", "country", "city", "country").alias("l")), "l")
    sql = """SELECT member_id, trim(x) FROM (SELECT member_id, unnest(string_split(concat_ws(', ', country, city, country), ',')) x
             FROM members) WHERE trim(x) <> ''"""
    assert_same(got, duck(b), sql)
    filled = cols.fill_defaults(m, {"city": "unknown", "email": F.col("country")})
    sql = "SELECT member_id, country, coalesce(city, 'unknown'), coalesce(email, country) FROM members"
    assert_same(filled, duck(b), sql)
    packed = m.select(cols.pack_columns(["member_id", "country"]).alias("j")).limit(1).first()["j"]
    assert packed.startswith('{"member_id":')


def test_row_hash_tells_null_from_empty(spark):
    # Made-up rows: a NULL, an empty string and values holding the separator.
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a|", ""), ("a", "|"), ("a", "|")], "x string, y string")
    hashes = [r["h"] for r in df.select(cols.row_hash(["x", "y"]).alias("h")).collect()]
    assert len(set(hashes)) == 4 and hashes[3] == hashes[4]


@pytest.mark.parametrize("base", BASES)
def test_full_coalesce_and_preaggregated_join(spark, base):
    b = data_dir(base)
    members = read_table(spark, b, "members").select("member_id", "country")
    ev = read_table(spark, b, "web_events")
    active = ev.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("member_id")).distinct()
    active = active.withColumn("seen", F.lit(1))
    got = joins.full_coalesce(members, active, ["member_id"])
    sql = """SELECT coalesce(m.member_id, a.member_id), m.country, a.seen, m.member_id IS NOT NULL, a.member_id IS NOT NULL
             FROM members m FULL JOIN (SELECT DISTINCT user_id AS member_id, 1 AS seen FROM web_events
                                       WHERE user_id IS NOT NULL) a ON m.member_id = a.member_id"""
    assert_same(got.select("member_id", "left_country", "right_seen", "in_left", "in_right"), duck(b), sql)
    got = joins.preaggregated_join(members, ev.withColumnRenamed("user_id", "member_id"), ["member_id"],
                                   [F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")])
    sql = """SELECT m.member_id, m.country, e.n, e.a FROM members m LEFT JOIN
             (SELECT user_id, count(*) n, sum(amount) a FROM web_events GROUP BY 1) e ON e.user_id = m.member_id"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_rank_zip_and_feed(spark, base):
    b = data_dir(base)
    ev = read_table(spark, b, "web_events")
    got = joins.rank_zip(ev, "product_id", read_table(spark, b, "members"), "member_id")
    sql = """SELECT a.i, a.v, b.v FROM
             (SELECT v, row_number() OVER (ORDER BY v) i FROM (SELECT DISTINCT product_id v FROM web_events WHERE product_id IS NOT NULL)) a
             JOIN (SELECT v, row_number() OVER (ORDER BY v) i FROM (SELECT DISTINCT member_id v FROM members)) b USING (i)"""
    assert_same(got, duck(b), sql)
    staff = read_table(spark, b, "staff").filter(F.col("manager_id").isNotNull())
    follows = staff.select(F.col("emp_id").alias("reader"), F.col("manager_id").alias("author"))
    posts = ev.filter(F.col("user_id").isNotNull()).dropDuplicates(["event_id"]).select(
        F.col("user_id").alias("author"), "event_id", "event_time"
    )
    got = joins.feed_top_n(follows, posts, "reader", "author", "event_time", 3)
    sql = """WITH p AS (SELECT DISTINCT user_id AS author, event_id, event_time FROM web_events WHERE user_id IS NOT NULL),
             e AS (SELECT DISTINCT emp_id AS reader, manager_id AS author FROM staff WHERE manager_id IS NOT NULL
                   UNION SELECT DISTINCT emp_id, emp_id FROM staff WHERE manager_id IS NOT NULL
                   UNION SELECT author, author FROM p),
             f AS (SELECT e.reader, p.*, row_number() OVER (PARTITION BY e.reader ORDER BY p.event_time DESC, p.author) rn
                   FROM e JOIN p USING (author))
             SELECT reader, author, event_time FROM f WHERE rn <= 3"""
    assert_same(got.select("reader", "author", "event_time"), duck(b), sql)


def test_merge_rows_update_insert_delete(spark):
    # Made-up rows covering match, source-only, target-only, delete and a NULL predicate.
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", None), (4, "d", 40)], "k int, name string, v int")
    source = spark.createDataFrame([(2, "B", 25), (3, "C", 0), (5, "E", 50), (4, "D", None)], "k int, name string, v int")
    got = changes.merge_rows(
        target, source, ["k"],
        update={"name": F.col("`s.name`"), "v": F.col("`s.v`")},
        delete_when=F.col("`s.v`") == 0,
    )
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [(1, "a", 10), (2, "B", 25), (4, "D", None), (5, "E", 50)]
    dup = spark.createDataFrame([(2, "x", 1), (2, "y", 2)], "k int, name string, v int")
    with pytest.raises(ValueError):
        changes.merge_rows(target, dup, ["k"])
    upd = changes.update_delete(target, {"v": F.col("v") + 1}, F.col("v") > 15, F.col("v") == 41)
    assert sorted(tuple(r) for r in upd.collect()) == [(1, "a", 10), (2, "b", 21), (3, "c", None)]


@pytest.mark.parametrize("base", BASES)
def test_nearest_k_matches_brute_force(spark, base):
    emb = read_table(spark, data_dir(base), "embeddings").filter(F.col("embedding").isNotNull())
    rows = [(r["vec_id"], list(r["embedding"])) for r in emb.collect()]
    query = rows[len(rows) // 2][1]
    got = [(r["vec_id"], round(r["distance"], 4)) for r in nearest_k(emb, "embedding", query, 5, "vec_id").collect()]
    brute = sorted(
        ((vid, sum((float(a) - float(b)) ** 2 for a, b in zip(v, query))) for vid, v in rows if len(v) == len(query)),
        key=lambda t: (t[1], t[0]),
    )[:5]
    assert got == [(vid, round(d, 4)) for vid, d in brute]


@pytest.mark.parametrize("base", BASES)
def test_vocabulary_lookup_matches_brute_force(spark, base):
    members = read_table(spark, data_dir(base), "members")
    words = sorted({r["w"] for r in members.select(F.lower("country").alias("w")).collect() if r["w"]})
    # Made-up patterns built from the vocabulary itself, plus ones that match nothing.
    pats = []
    for w in words[:6]:
        pats += [(w, "exact"), (w[:2], "prefix"), ("." + w[1:], "wildcard"), (w[:1] + "." * (len(w) - 1), "wildcard")]
    pats += [("zzzz", "exact"), ("qq", "prefix"), ("..", "wildcard"), (".", "wildcard")]
    vocab = spark.createDataFrame([(w,) for w in words], "w string")
    patterns = spark.createDataFrame(pats, "p string, m string")
    got = {(r["p"], r["m"]): r["matches"] for r in text_groups.vocabulary_lookup(vocab, "w", patterns, "p", "m").collect()}

    def count(p, m):
        if m == "exact":
            return sum(w == p for w in words)
        if m == "prefix":
            return sum(w.startswith(p) for w in words)
        rx = re.compile("^" + "".join("." if ch == "." else re.escape(ch) for ch in p) + "$", re.S)
        return sum(bool(rx.match(w)) for w in words)

    assert got == {(p, m): count(p, m) for p, m in set(pats)}


@pytest.mark.parametrize("base", BASES)
def test_conform_schema(spark, base):
    b = data_dir(base)
    landed = read_table(spark, b, "txn_landing")
    got = cols.conform_schema(landed, {"transaction_id": "string", "amount": "decimal(12,2)", "missing": "int"})
    assert got.columns[:3] == ["transaction_id", "amount", "missing"]
    assert set(got.columns[3:]) == set(landed.columns) - {"transaction_id", "amount"}
    sql = """SELECT transaction_id, TRY_CAST(amount AS DECIMAL(12,2)), NULL FROM txn_landing"""
    assert_same(got.select("transaction_id", "amount", "missing"), duck(b), sql)
