"""Anonymous groups, noisy counts, keyed tokens and matched registers, on people made up for the tests."""

import collections
import itertools
import random

import pytest

from sieve.functions.detect import PII_TYPES
from sieve.operators import anonymity as AN
from sieve.operators import exposure as EX
from sieve.operators import linkage
from sieve.operators import people as PP
from sieve.operators.findings import FINDING_COLUMNS
from sieve.plans import intake


@pytest.fixture(scope="module")
def people():
    """Made-up attributes with common and rare values, some unknown."""
    rng = random.Random(4)
    regions = ["서울"] * 9 + ["부산"] * 4 + ["", "제주", "x1", "x2", "x3"]
    return [(rng.choice("남남여") if rng.random() < 0.95 else "", rng.choice([None, *range(1950, 1990)]), rng.choice(regions)) for _ in range(600)]


def fits(person, group):
    gender, year, region = person
    low, high = (-1 if y is None else y for y in (group.birth_from, group.birth_to))
    return gender in group.genders and region in group.regions and low <= (-1 if year is None else year) <= high


def can_be_divided(own, k):
    """Whether one gender, one region or the years up to some year can be set apart."""
    sides = [sum(p[i] == v for p in own) for i in (0, 2) for v in {p[i] for p in own}]
    years = [-1 if p[1] is None else p[1] for p in own]
    return any(k <= n <= len(own) - k for n in sides + [sum(y <= year for y in years) for year in set(years)])


def test_nobody_stands_out(spark, people):
    groups = AN.k_anonymous(spark.createDataFrame(people, "gender string, birth_year int, region string"), k=5).collect()
    members = collections.defaultdict(list)
    for person in people:
        (place,) = [i for i, g in enumerate(groups) if fits(person, g)]
        members[place].append(person)
    assert len(groups) > 30
    for i, g in enumerate(groups):
        own = members[i]
        assert g.n_people == len(own) >= 5 and not can_be_divided(own, 5)
        assert g.genders == sorted({p[0] for p in own}) and g.regions == sorted({p[2] for p in own})


@pytest.mark.parametrize("n", [0, 4, 5])
def test_few_people(spark, people, n):
    table = spark.createDataFrame(people[:n], "gender string, birth_year int, region string")
    assert sum(g.n_people for g in AN.k_anonymous(table, k=5).collect()) == (5 if n == 5 else 0)


def test_a_person_counts_once_for_each_type(spark):
    # Made-up findings: three records, of which two hold the same resident number.
    rows = [("a", "s", 1, 1, "rrn", "900101-1234567"), ("b", "s", 9, 4, "rrn", "9001011234567"), ("a", "s", 1, 2, "email", "a@x.example"),
            ("b", "s", 9, 2, "email", "b@x.example"), ("b", "s", 9, 3, "email", "c@x.example"), ("c", "s", 1, 2, "email", "d@x.example")]
    found = spark.createDataFrame(rows, "source_path string, container string, row long, col int, pii_type string, text string")
    counts = EX.people_by_type(found).first().asDict()
    assert counts == {t: {"rrn": 1, "email": 2}.get(t, 0) for t in PII_TYPES}
    first, second = ({r.pii_type: r.n for r in EX.noisy_counts(found).collect()} for _ in range(2))
    assert first.keys() == second.keys() == set(PII_TYPES) and all(first[t] != second[t] for t in PII_TYPES)
    kept = EX.noisy_counts(found)
    assert sorted(kept.collect()) == sorted(kept.collect())


def test_noise_has_the_promised_scale():
    draws = [EX.laplace(8) for _ in range(40_000)]
    assert abs(sum(draws) / len(draws)) < 0.4
    assert sum(map(abs, draws)) / len(draws) == pytest.approx(8, rel=0.05)


def test_tokens_join_and_tell_nothing(spark, small_dir):
    one, two = b"made-up key number one", b"made-up key number two"
    values = [("phone", "010-1234-5678"), ("phone", "+82 10 1234 5678"), ("phone", "00821012345678"), ("email", "A@x.example"),
              ("email", "a@X.example "), ("name", "01012345678"), ("name", None)]
    rows = [(str(i), t, "f", "xlsx", "s", i, 1, "h", None, v) for i, (t, v) in enumerate(values)]
    table = spark.createDataFrame(rows, intake.detect_pii(spark, small_dir).select(*FINDING_COLUMNS).schema)
    made, swapped = EX.pseudonymise(table, one, two), EX.pseudonymise(table, two, one)
    found = {r.row: r for r in made.collect()}
    tokens = [found[i].token for i in range(len(values))]
    assert len(set(tokens[:3])) == len(set(tokens[3:5])) == 1 and len(set(tokens)) == 4 and tokens[6] is None
    assert {(r.row, r.token, r.old_token) for r in swapped.collect()} == {(r.row, r.old_token, r.token) for r in found.values()}
    assert not {r.token for r in found.values() if r.token} & {r.old_token for r in found.values()}
    assert "id" not in made.columns and "text" not in made.columns
    assert "made-up" not in made._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        EX.pseudonymise(table, b"short", two)


SCHEMA = "id long, name string, phone string, email string, address string"


def test_matched_registers(spark):
    rng = random.Random(5)
    names = ["".join(p) for p in itertools.product("김이박최", "가나다라", "마바사아")]
    people = [(i, rng.choice(names), f"010-{rng.randrange(10000):04}-{rng.randrange(10000):04}", f"u{i}@x.example", f"서울 {rng.randrange(400)}")
              for i in range(1500)]
    first = [p for p in people if p[0] % 5]
    second = [(i, n, p[:9] + "0000" if i % 2 else p, None if i % 3 == 0 else e, a if i % 7 else None) for i, n, p, e, a in people if i % 4]
    # Made-up copies: the same record many times on both sides must not be paired with each other over and over.
    copies = [(5000 + i, "홍길동", "010-1111-2222", "hong@x.example", "부산 1") for i in range(300)]
    got = linkage.match_people(spark.createDataFrame(first + copies, SCHEMA), spark.createDataFrame(second + copies[:200], SCHEMA), ["id"]).collect()
    assert len({r.a_id for r in got}) == len({r.b_id for r in got}) == len(got)
    assert sum(r.a_id >= 5000 for r in got) == 200 and all((r.a_id >= 5000) == (r.b_id >= 5000) for r in got)
    pairs = [r for r in got if r.a_id < 5000]
    right = sum(r.a_id == r.b_id for r in pairs)
    assert right >= 0.97 * len(pairs) and right >= 0.95 * len({p[0] for p in first} & {p[0] for p in second})
    assert all(0.5 < r.probability <= 1 for r in got)


def test_registers_without_people(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a", None, None, None)], SCHEMA)
    assert linkage.match_people(empty, one, ["id"]).count() == linkage.match_people(one, one, ["id"]).count() == 0


def test_breach_notices_reach_every_person(spark):
    # Made-up findings of four records; the first two are one person's.
    rows = [("b", "s", 1, "email", "a@x.example"), ("a", "s", 2, "phone", "tel 010-1234-5678"), ("a", "s", 2, "name", "홍길동"),
            ("a", "s", 10, "address", "서울"), ("a", "t", 1, "phone", "02-123")]
    found = spark.createDataFrame(rows, "source_path string, container string, row long, pii_type string, text string")
    linked = spark.createDataFrame([("a", "s", 2, "p"), ("b", "s", 1, "p")], "source_path string, container string, row long, person_id string")
    assert {tuple(map(str, r)) for r in PP.breach_notices(found, linked).collect()} == {
        ("a", "s", "2", "2", "2", "['email', 'name', 'phone']", "a@x.example", "010-1234-5678"),
        ("a", "s", "10", "1", "1", "['address']", "None", "None"), ("a", "t", "1", "1", "1", "['phone']", "None", "None")}


def test_breach_notices_cover_all_records(spark, small_dir):
    people = intake.breach_notice_people(spark, small_dir).collect()
    records = intake.sheet_findings(spark, small_dir).select(*PP.PERSON_KEY).distinct().count()
    assert sum(p.n_records for p in people) == records and all(p.pii_types == sorted(set(p.pii_types)) != [] for p in people)
