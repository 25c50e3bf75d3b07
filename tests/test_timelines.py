"""Episodes, last values, running medications, pairs of conditions and the cost cube against brute force on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import pytest

from caregrid.plans.kpis import cost_cube
from caregrid.plans.gold import dim_date
from caregrid.plans.outcomes import comorbidity_pairs, inpatient_census, survival_after_diagnosis

START = dt.datetime(2015, 1, 1)
HOUR = dt.timedelta(hours=1)


def cents(costs):
    known = [Decimal(repr(c)) for c in costs if c is not None]
    return float(sum(known).quantize(Decimal("0.01"), ROUND_HALF_UP)) if known else None


@pytest.fixture(scope="module")
def history():
    """Encounters, observations and medications of a few patients; ``hot`` has most of them."""
    rng = random.Random(4)
    when = lambda: None if rng.random() < 0.05 else START + HOUR * rng.choice([rng.randrange(40_000), 720 * rng.randrange(40)])
    who = lambda: rng.choice(["hot", "hot", "hot", "a", "b", "c"])

    def span():
        start = when()
        end = None if start is None or rng.random() < 0.3 else start + HOUR * rng.choice([0, 5, -3, 720, rng.randrange(3000)])
        return start, end

    visits = [(f"e{i}", who(), *span(), rng.choice([None, 1.005, 2.5, 10.0]), rng.choice(["x", None]), rng.choice(["p", "q", None])) for i in range(150)]
    values = [(who(), f"v{i % 7}", when(), rng.choice(["k1", "k2", None]), rng.choice(["", None, "1.0", "b", "a"]), rng.choice([None, "u", "v"])) for i in range(300)]
    drugs = [(who(), rng.choice("mno"), *span()) for _ in range(40)]
    return visits, values + values[:5], drugs + drugs[:5]


@pytest.fixture()
def facts(spark, history):
    visits, values, drugs = history
    return (
        spark.createDataFrame(visits, "encounter_id string, patient_id string, start_datetime timestamp, end_datetime timestamp, total_claim_cost double, encounter_class string, payer_id string"),
        spark.createDataFrame(values, "patient_id string, encounter_id string, observation_datetime timestamp, observation_code string, observation_value string, units string"),
        spark.createDataFrame(drugs, "patient_id string, medication_code string, medication_start_datetime timestamp, medication_end_datetime timestamp"),
    )


def test_condition_pairs_and_their_lift(spark):
    rng = random.Random(6)
    rows = [(f"p{i}", rng.choice("abcdef")) for i in range(120) for _ in range(3)] + [("p1", None)]
    patients = spark.createDataFrame([(f"p{i}",) for i in range(150)], "patient_id string")
    codes = defaultdict(set)
    for p, c in rows:
        codes[p] |= {c} - {None}
    single = Counter(c for s in codes.values() for c in s)
    pairs = Counter(pair for s in codes.values() for pair in combinations(sorted(s), 2))
    for limit in (1, 100):
        expected = {(a, b, n, n * 150 / (single[a] * single[b])) for (a, b), n in pairs.items() if n * 1000 >= 150 * limit}
        got = comorbidity_pairs(spark.createDataFrame(rows, "patient_id string, condition_code string"), patients, limit).collect()
        assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_cost_cube_has_every_subtotal(history, facts):
    expected = {}
    for flags in product([True, False], repeat=3):
        groups = defaultdict(list)
        for _, patient, start, _, cost, kind, payer in history[0]:
            key = (kind, payer, start and start.year)
            groups[tuple(k if f else None for k, f in zip(key, flags))].append((patient, cost))
        expected |= {(*flags, *key): (len(g), len({p for p, _ in g}), cents(c for _, c in g)) for key, g in groups.items()}
    got = cost_cube(facts[0]).collect()
    assert {tuple(r[:6]): tuple(r[6:]) for r in got} == expected and len(got) == len(expected)
    assert [tuple(r) for r in cost_cube(facts[0].limit(0)).collect()] == [(False, False, False, None, None, None, 0, 0, None)]


def test_survival_follows_every_patient_to_death_or_the_report(spark):
    rng = random.Random(9)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    deaths = {f"p{i}": rng.choice([None, None, day(rng.randrange(60))]) for i in range(80)}
    found = [(p, rng.choice("ab"), rng.choice([None, day(rng.randrange(50))])) for p in deaths for _ in range(3)]
    found += [("p0", "all", day(0)), ("p1", "late", day(400))]
    deaths["p0"] = day(3)
    conditions = spark.createDataFrame(found, "patient_id string, condition_code string, condition_start_date date")
    patients = spark.createDataFrame(list(deaths.items()), "patient_id string, death_date date")
    expected, reported = {}, day(45)
    for code in "ab", "all", "late":
        for c in code if code == "ab" else [code]:
            first = {p: min(d for q, k, d in found if (q, k) == (p, c) and d) for p in {q for q, k, d in found if k == c and d}}
            dead = {p: bool(deaths[p] and deaths[p] <= reported) for p in first}
            days = {p: ((deaths[p] if dead[p] else reported) - first[p]).days for p in first}
            days = {p: n for p, n in days.items() if n >= 0}
            alive = 1.0
            for n in sorted({0, *(n for p, n in days.items() if dead[p])} if days else ()):
                risk, died = sum(m >= n for m in days.values()), sum(m == n and dead[p] for p, m in days.items())
                alive *= 1 - died / risk
                expected[c, n] = (risk, died, pytest.approx(alive, abs=1e-12))
    got = {(r.condition_code, r.days): tuple(r[2:]) for r in survival_after_diagnosis(conditions, patients, reported).collect()}
    assert got == expected and got["all", 3] == (1, 1, 0) and len(got) > 10


def test_census_counts_patients_and_the_busiest_moment(spark):
    rng = random.Random(10)
    begin = dt.datetime(2020, 3, 1)
    rows = []
    for _ in range(150):
        start = begin + HOUR * rng.choice([24, 12, 6]) * rng.randrange(20)
        end = rng.choice([None, start, start + HOUR * rng.choice([-5, 6, 12, 24, 100])])
        rows.append((rng.choice(["h1", "h1", None]), f"p{rng.randrange(30)}", rng.choice(["inpatient"] * 5 + ["other"]), start, end))
    rows.append(("h2", "p", "inpatient", begin - HOUR * 24 * 40, begin + HOUR))
    expected = {}
    stays = [r for r in rows if r[2] == "inpatient" and r[4] and r[4] > r[3]]
    for hospital, n in product(["h1", "h2", None], range(-3, 30)):
        midnight = begin + HOUR * 24 * n
        here = [r for r in stays if r[0] == hospital and r[3] < midnight + HOUR * 24 and r[4] > midnight]
        if here and n >= -2:
            moments = [max(r[3], midnight) for r in here]
            expected[hospital, midnight.date()] = (len({r[1] for r in here}), max(sum(r[3] <= m < r[4] for r in here) for m in moments))
    schema = "organization_id string, patient_id string, encounter_class string, start_datetime timestamp, end_datetime timestamp"
    got = inpatient_census(spark.createDataFrame(rows, schema), dim_date(spark, "2020-02-28", "2020-12-31")).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
