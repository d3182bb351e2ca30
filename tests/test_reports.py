"""Test each report on small inputs against hand-computed results. The scanner reports are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest

from pitwall.plans import finding_reports, geography, history, quality, seasons
from pitwall.plans.comparison import compare_tables
from pitwall.plans.mart import VenueMart
from tests.comparison import to_multiset, to_tuples
from tests.rows import day, make_df, make_records, make_report_json, result

NEAR = "Cerca del ecuador"
FAR = "Lejos del ecuador"


def assert_rows(actual, *expected: tuple) -> None:
    assert to_multiset(actual) == to_multiset(list(expected))


@pytest.fixture(scope="module")
def circuits(spark):
    rows = make_records(
        "circuit_id circuit_ref location country latitude altitude",
        (1, "sepang", "Sepang", "Malaysia", 2.0, 20),
        *[(2, "monza", "Monza", "Italy", 45.0, 200)] * 2,
        (3, "imola", None, "Italy", 44.0, None),
        (4, "unused", "Lima", "Peru", -12.0, 150),
    )
    return make_df(spark, "circuits", rows)


@pytest.fixture(scope="module")
def races(spark):
    """Races at Sepang (2000, 2001, 2004), Monza (2000, duplicate circuit row) and Imola (2001, one null race ID)."""
    valid = [
        (10, 2000, 1),
        (11, 2001, 1),
        (12, 2004, 1),
        (13, 2000, 2),
        (None, 2001, 3),
        (14, 2001, 3),
        (15, 2001, 3),
    ]
    rejected = [
        (20, 1978, 1),
        (21, None, 1),
        (22, 2000, 99),
        (23, 2000, None),
        (None, 2000, None),
        (None, None, None),
    ]
    return make_df(
        spark, "races", make_records("race_id race_year circuit_id", *valid, *rejected)
    )


def test_races_per_circuit(races, circuits):
    counts = seasons.races_per_circuit(races, circuits)
    assert_rows(
        counts, ("Malaysia", "sepang", 3), ("Italy", "monza", 2), ("Italy", "imola", 2)
    )


def test_highest_circuits(races, circuits):
    sepang = (1, "sepang", "Malaysia", 20, "Internacional", NEAR)
    highest = seasons.highest_circuits(races, circuits)
    assert_rows(
        highest,
        (2000, 2, "monza", "Italy", 200, "Local", FAR),
        (2001, *sepang),
        (2004, *sepang),
    )


def test_country_season_cube(races, circuits):
    assert_rows(
        seasons.country_season_cube(races, circuits),
        *(
            ("country_year", "Malaysia", year, 1, 1, 1, 20, 20)
            for year in (2000, 2001, 2004)
        ),
        ("country_year", "Italy", 2000, 2, 2, 1, 200, 200),
        ("country_year", "Italy", 2001, 3, 0, 1, None, None),
        ("country", "Malaysia", None, 3, 3, 1, 20, 20),
        ("country", "Italy", None, 5, 2, 2, 200, 200),
        ("year", None, 2000, 3, 3, 2, 200, 20),
        ("year", None, 2001, 4, 1, 2, 20, 20),
        ("year", None, 2004, 1, 1, 1, 20, 20),
        ("total", None, None, 8, 5, 3, 200, 20),
    )


def test_label_mix(races, circuits):
    assert_rows(
        seasons.label_mix(races, circuits),
        (2000, 1, 0, 2, 0, 1 / 3, 1 / 3, 140),
        (2001, 1, 0, 0, 3, 1 / 4, 1 / 4, 20),
        (2004, 1, 0, 0, 0, 1, 1, 20),
    )


def test_top_circuits(races, circuits):
    top_ranked = [("Malaysia", 1, 1, 3, 1), ("Italy", 1, 3, 2, 2 / 3)]
    assert_rows(
        seasons.top_circuits(races, circuits), *top_ranked, ("Italy", 2, 2, 1, 1 / 3)
    )
    assert_rows(seasons.top_circuits(races, circuits, top=1), *top_ranked)


def test_country_growth(races, circuits):
    assert_rows(
        seasons.country_growth(races, circuits),
        ("Malaysia", 2000, 1, 1, 0.2, 1),
        ("Malaysia", 2001, 1, 0, 0.4, 2),
        ("Malaysia", 2004, 1, 1, 0.6, 3),
        ("Italy", 2000, 1, 1, 0.2, 1),
        ("Italy", 2001, 2, 1, 0.6, 3),
    )


def test_hosting_streaks(races, circuits):
    sepang = [(1, 2000, 2001, 2, None), (1, 2004, 2004, 1, 2)]
    assert_rows(
        seasons.hosting_streaks(races, circuits),
        *sepang,
        (2, 2000, 2000, 1, None),
        (3, 2001, 2001, 1, None),
    )


def test_season_turnover(races, circuits):
    turnover = seasons.season_turnover(races, circuits)
    assert_rows(
        turnover, (2000, 2, 2, 0, 0, 0), (2001, 2, 1, 1, 0, 1), (2004, 1, 0, 0, 1, 0)
    )


def test_find_rejected_races(races, circuits):
    reasons = quality.find_rejected_races(races, circuits).select("race_id", "reason")
    rows_with_id = [
        (20, "before_cutoff"),
        (21, "no_year"),
        (22, "unknown_circuit"),
        (23, "no_circuit_id"),
    ]
    assert_rows(reasons, *rows_with_id, (None, "no_keys"), (None, "empty"))


def test_reconcile_layers(races, circuits):
    assert_rows(
        quality.reconcile_layers(races, circuits),
        (None, 2, 1, 0, 1, 0, 0, 0),
        (1978, 1, 0, 0, 1, 0, 0, 0),
        (2000, 5, 1, 2, 0, 2, 3, 3),
        (2001, 4, 0, 0, 0, 4, 4, 1),
        (2004, 1, 0, 0, 0, 1, 1, 1),
    )


def test_check_circuit_coverage(races, circuits):
    assert_rows(
        quality.check_circuit_coverage(races, circuits),
        (1, "matched", 1, 5, 1978, 2004),
        (2, "matched", 2, 1, 2000, 2000),
        (3, "matched", 1, 3, 2001, 2001),
        (4, "unused", 1, 0, None, None),
        (99, "unknown", 0, 1, 2000, 2000),
    )


def test_check_circuit_values(spark):
    rows = [(1, "Pole", 90.0, -180.0, 0), (2, " ", 0.0, 0.0, None)]
    rows += [(3, "A", math.nan, 181.0, 1), (4, "B", -91.0, 0.0, 1)]
    circuits = make_df(
        spark,
        "circuits",
        make_records("circuit_id location latitude longitude altitude", *rows),
    )
    assert_rows(
        quality.check_circuit_values(circuits).drop("circuit_ref"),
        *(
            (2, check)
            for check in ("missing_altitude", "missing_location", "zero_position")
        ),
        *((3, check) for check in ("missing_position", "longitude_range")),
        (4, "latitude_range"),
    )


def test_find_double_bookings(spark):
    may, june = date(2001, 5, 1), date(2001, 6, 1)
    rows = [
        (5, 7, may),
        (3, 7, may),
        (3, 7, may),
        (3, 7, june),
        (None, 7, june),
        (8, 7, None),
        (9, 7, None),
    ]
    races = make_df(spark, "races", make_records("race_id circuit_id race_date", *rows))
    assert_rows(quality.find_double_bookings(races), (7, may, 2, 3, 5))


def test_find_calendar_gaps(spark):
    rows = [(1, 1, "whole/1"), (1, 1, "whole/1"), (2, 1, "gap/1"), (3, 4, "gap/4")]
    rows += [(4, 1, "twice/1"), (5, 1, "twice/1")]
    races = make_df(spark, "races", make_records("race_id round url", *rows))
    assert_rows(quality.find_calendar_gaps(races), ("gap", 4, 2, 0), ("twice", 1, 0, 1))


@pytest.mark.usefixtures("foreign_settings")
def test_parse_race_start_times(spark):
    may = date(2001, 5, 1)
    rows = [
        (1, 2001, may, "23:59:59"),
        (2, 2002, may, "24:00:00"),
        (3, None, may, r"\N"),
        (4, 2001, None, "12:00:00"),
    ]
    assert_rows(
        quality.parse_race_start_times(
            make_df(
                spark,
                "races",
                make_records("race_id race_year race_date race_time", *rows),
            )
        ),
        (1, 2001, datetime(2001, 5, 1, 23, 59, 59, tzinfo=UTC), "ok", False),
        (2, 2002, None, "bad_time", True),
        (3, None, None, "no_time", None),
        (4, 2001, None, "no_date", None),
    )


@pytest.fixture
def changing_circuit(spark):
    """Altitude starts at 10 m, is 30 m after the later of two day 2 updates, unchanged on day 3 and null from day 5."""
    changes = [
        (1, 7, day(2), 20),
        (2, 7, day(2), 30),
        (3, 7, day(3), 30),
        (4, 7, day(5), None),
    ]
    updates = make_df(
        spark,
        "circuit_updates",
        make_records("update_id circuit_id changed_at altitude", *changes),
    )
    return (
        make_df(
            spark, "circuits", make_records("circuit_id altitude", (7, 5), (7, 10))
        ),
        updates,
    )


def test_build_circuit_history(changing_circuit):
    versions = history.build_circuit_history(*changing_circuit)
    assert_rows(
        versions.select(
            "version_no", "altitude", "valid_from", "valid_to", "is_current"
        ),
        (1, 10, day(0), day(2), False),
        (2, 30, day(2), day(5), False),
        (3, None, day(5), None, True),
    )


def test_join_circuits_as_of_update(spark, changing_circuit):
    rows = [(1, 7, day(1), False), (2, 7, day(2), False), (3, 7, day(9), False)]
    rows += [(4, 8, day(9), False), (5, 7, day(9), True)]
    updates = make_df(
        spark,
        "race_updates",
        make_records("update_id circuit_id changed_at is_deleted", *rows, rows[0]),
    )
    assert_rows(
        history.join_circuits_as_of_update(updates, *changing_circuit).drop(
            "race_id", "circuit_id", "country"
        ),
        (1, "stored", None, 10, "Baja"),
        (2, "update", 2, 30, "Baja"),
        (3, "update", 4, None, None),
        (4, "none", None, None, None),
    )


def test_compute_calendar_legs(spark):
    positions = make_records(
        "circuit_id latitude longitude",
        (1, 0.0, 0.0),
        (2, 0.0, 90.0),
        (3, 45.5, 90.0),
        (4, 99.0, 0.0),
    )
    rounds = [
        (2001, "f/1", 1, 1),
        (2001, "f/2", 2, 4),
        (2001, "f/3", 3, 2),
        (2001, "f/3", 3, 3),
        (2001, "f/5", 5, 3),
    ]
    races = make_df(
        spark,
        "races",
        make_records("race_year url round circuit_id", *rounds, (2001, "g/4", 4, 1)),
    )
    km_per_degree = 6371 * math.pi / 180
    assert sorted(
        to_tuples(
            geography.compute_calendar_legs(
                races, make_df(spark, "circuits", positions)
            )
        )
    ) == [
        ("f", 3, 1, 1, 2, 0, pytest.approx(90 * km_per_degree)),
        ("f", 5, 3, 2, 3, 45, pytest.approx(45.5 * km_per_degree)),
    ]


def test_venue_mart(spark, layers):
    linked = [
        (2, "a", "", "Old", 10, day(0)),
        (5, "a", "u", "New", None, day(1)),
        (9, "", "u", None, None, day(2)),
    ]
    unused_circuit = (7, "", "", "Idle", 1, day(0))
    relocated_race = [(1, 7, day(0)), (1, 9, day(1))]
    circuits = make_records(
        "circuit_id circuit_ref url name altitude ingestion_date",
        *linked,
        unused_circuit,
    )
    races = make_records(
        "race_id circuit_id ingestion_date",
        *relocated_race,
        (2, 99, day(0)),
        (None, 7, day(0)),
    )
    mart = VenueMart.at(spark, layers.catalog, layers.golden)
    df = mart.rebuild(
        make_df(spark, "races", races), make_df(spark, "circuits", circuits)
    ).read()
    assert_rows(
        df.select("race_id", "circuit_id", "venue_id", "venue_name", "altitude"),
        (1, 9, 2, "New", 10),
        (2, 99, None, None, None),
        (None, None, 7, "Idle", 1),
    )


def test_compare_tables(spark, layers):
    old, new = (
        layers.table(spark, schema, "things").overwrite(
            spark.createDataFrame(zip(ids, ids[::-1]), "id int, other int")
        )
        for schema, ids in (
            (layers.silver, [1, 1, 2, None]),
            (layers.exploratory, [1, None, 3]),
        )
    )
    assert_rows(
        compare_tables(spark, old.identifier, new.identifier, ["id"]),
        (1, 2, 1),
        (2, 1, 0),
        (3, 0, 1),
    )


@pytest.fixture(scope="module")
def files(spark):
    rows = make_records(
        "file_path repo build_id content",
        (
            "a.sarif",
            "app",
            1,
            make_report_json(result("high", "R1"), result("", "R2", level="error")),
        ),
        (
            "b.sarif",
            "app",
            2,
            make_report_json(result("low", "R1"), result(None, "R2", level="error")),
        ),
        ("c.sarif", "lib", 3, make_report_json(result("Critical", "R1"), {})),
        ("d.json", "lib", 3, make_report_json(result("high", "R3"))),
        ("e.sarif", "lib", 4, '["é"]'),
        ("f.sarif", "lib", 4, "\n"),
        ("g.sarif", "lib", 4, "{"),
    )
    return make_df(spark, "scan_reports", rows)


def test_flatten_findings(files, layers):
    assert_rows(
        finding_reports.flatten_findings(
            files.filter("repo = 'lib'"), layers.catalog, layers.silver
        ).read(),
        ("c.sarif", 0, 0, "lib", 3, "R1", "CRITICAL", 3, "text"),
        ("c.sarif", 0, 1, "lib", 3, "", "", None, ""),
    )


def test_find_unreadable_files(files):
    skipped = finding_reports.find_unreadable_files(files).drop("repo", "build_id")
    assert_rows(
        skipped,
        ("e.sarif", "not_object", 6),
        ("f.sarif", "empty", 1),
        ("g.sarif", "invalid_json", 1),
    )


def test_sweep_thresholds(files):
    sweep = finding_reports.sweep_thresholds(files, ["low", "critical", "severe"])
    assert_rows(
        sweep, ("LOW", 0, 3, 3, 2), ("CRITICAL", 3, 1, 1, 1), ("SEVERE", 2, 2, 2, 2)
    )


def test_summarize_findings_by_rule(files):
    by_rule = finding_reports.summarize_findings_by_rule(files)
    assert_rows(
        by_rule,
        ("R1", 1, 0, 1, 1, 0, 2, 2),
        ("R2", 0, 0, 0, 0, 2, 1, 0),
        ("", 0, 0, 0, 0, 1, 1, 0),
    )


def test_summarize_unknown_severities(files):
    assert_rows(
        finding_reports.summarize_unknown_severities(files),
        ("ERROR", 2, 2, 1),
        ("", 1, 1, 0),
    )
