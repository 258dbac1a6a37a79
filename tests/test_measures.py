"""CMS122 and CMS111 on hand-built bundles, including the boundary cases."""

from __future__ import annotations

from builders import base_resources, diabetes, encounter, hba1c, patient, warehouse


def _cms122(spark, scratch, resources):
    return {r["patient_id"]: r for r in warehouse(spark, scratch, resources).cms122_measure.collect()}


def test_base_bundle_reaches_both_measures(spark, scratch):
    wh = warehouse(spark, scratch, base_resources())
    m = wh.cms122_measure.collect()
    assert len(m) == 1 and m[0]["numerator_reason"] == "POOR_CONTROL" and m[0]["hba1c_value"] == 9.4
    assert m[0]["measure_result"] == "POOR_CONTROL" and m[0]["in_numerator"] and m[0]["in_denominator"]
    ed = wh.cms111_measure.collect()
    assert len(ed) == 1 and ed[0]["ed_encounter_id"] == "e1" and ed[0]["ed_time_minutes"] == 150
    assert ed[0]["service_provider_id"] == "f1"
    assert ed[0]["median_ed_time_minutes_overall"] == 150.0
    assert ed[0]["median_ed_time_minutes_by_facility"] == 150.0
    pat = wh.stg_patient.collect()[0]
    assert pat["ethnicity"] == "Not Hispanic or Latino" and pat["race"] == "White"
    assert pat["latitude"] == 44.9 and pat["phone"] == "555-0100" and pat["birth_sex"] == "F"


def test_exactly_nine_is_controlled(spark, scratch):
    res = base_resources()
    res[4] = hba1c("o1", value=9.0)
    assert _cms122(spark, scratch, res)["p1"]["measure_result"] == "CONTROLLED"


def test_amended_or_previous_year_result_means_no_result(spark, scratch):
    for obs in (hba1c("o1", status="amended"), hba1c("o1", when="2023-06-01T10:00:00-08:00")):
        res = base_resources()
        res[4] = obs
        assert _cms122(spark, scratch, res)["p1"]["numerator_reason"] == "NO_RESULT"


def test_latest_result_without_value(spark, scratch):
    later = "2024-05-01T10:00:00-08:00"
    res = base_resources() + [hba1c("o2", value=None, when=later, absent="asked-declined")]
    assert _cms122(spark, scratch, res)["p1"]["numerator_reason"] == "ABSENT_RESULT"
    res = base_resources() + [hba1c("o2", value=None, when=later)]
    row = _cms122(spark, scratch, res)["p1"]
    assert row["numerator_reason"] is None and row["measure_result"] == "CONTROLLED"


def test_tie_at_same_instant_goes_to_greater_observation_id(spark, scratch):
    res = base_resources() + [hba1c("o9", value=6.0)]
    assert _cms122(spark, scratch, res)["p1"]["hba1c_value"] == 6.0


def test_result_late_on_new_years_eve_local_time_is_in_period(spark, scratch):
    res = base_resources()
    res[4] = hba1c("o1", value=10.0, when="2024-12-31T20:00:00-08:00")
    assert _cms122(spark, scratch, res)["p1"]["hba1c_value"] == 10.0


def test_age_bounds_by_calendar_year(spark, scratch):
    expected = {"1948-12-31": False, "1949-01-01": True, "2006-12-31": True, "2007-01-01": False}
    for birth, inside in expected.items():
        res = base_resources()
        res[0] = patient(birth=birth)
        assert ("p1" in _cms122(spark, scratch, res)) is inside, birth


def test_death_after_period_still_excludes(spark, scratch):
    res = base_resources()
    res[0] = patient(deceasedDateTime="2025-03-01T00:00:00Z")
    assert _cms122(spark, scratch, res) == {}
    res[0] = patient(deceasedDateTime=None)
    assert "p1" in _cms122(spark, scratch, res)


def test_non_qualifying_class_or_condition_excludes(spark, scratch):
    res = [patient(), encounter("e9", cls="VR"), diabetes(), hba1c("o1")]
    assert _cms122(spark, scratch, res) == {}
    for cond in (diabetes(clinical="resolved"), diabetes(system="http://other.example.org"),
                 diabetes(verification="provisional")):
        res = [patient(), encounter("e9"), cond, hba1c("o1")]
        assert _cms122(spark, scratch, res) == {}


def _admitted(spark, scratch, admission_start):
    res = [
        patient(),
        encounter("ed", cls="EMER", start="2024-03-01T10:00:00Z", end="2024-03-01T12:00:00Z"),
        encounter("adm", cls="IMP", start=admission_start, end="2024-03-05T12:00:00Z"),
    ]
    return [r["ed_encounter_id"] for r in warehouse(spark, scratch, res).cms111_measure.collect()]


def test_admission_window_is_inclusive_24_hours(spark, scratch):
    assert _admitted(spark, scratch, "2024-03-01T11:59:59Z") == []
    assert _admitted(spark, scratch, "2024-03-01T12:00:00Z") == ["ed"]
    assert _admitted(spark, scratch, "2024-03-02T12:00:00Z") == ["ed"]
    assert _admitted(spark, scratch, "2024-03-02T12:00:01Z") == []


def test_two_admissions_give_one_row_and_pairs_are_kept(spark, scratch):
    res = [
        patient(),
        encounter("ed", cls="EMER", start="2024-03-01T10:00:00Z", end="2024-03-01T12:00:00Z"),
        encounter("a1", cls="IMP", start="2024-03-01T13:00:00Z", end="2024-03-05T12:00:00Z"),
        encounter("a2", cls="IMP", start="2024-03-02T11:00:00Z", end="2024-03-05T12:00:00Z"),
    ]
    wh = warehouse(spark, scratch, res)
    assert wh.cms111_measure.count() == 1
    gaps = sorted(r["gap_seconds"] for r in wh.ed_admission_pairs.collect())
    assert gaps == [3600, 23 * 3600]


def test_ed_by_type_or_class_and_minute_boundaries(spark, scratch):
    res = [
        patient(),
        encounter("amb_ed_type", cls="AMB", type_code="ED-1", start="2024-03-01T10:00:00Z", end="2024-03-01T11:00:00Z"),
        encounter("emer_no_type", cls="EMER", start="2024-04-01T10:00:00Z", end="2024-04-01T11:00:00Z"),
        encounter("zero", cls="EMER", start="2024-05-01T10:00:01Z", end="2024-05-01T10:00:59Z"),
        encounter("one", cls="EMER", start="2024-06-01T10:00:59Z", end="2024-06-01T10:01:01Z"),
    ]
    visits = {r["ed_encounter_id"]: r["ed_time_minutes"] for r in warehouse(spark, scratch, res).cms111_ed_visits.collect()}
    assert visits == {"amb_ed_type": 60, "emer_no_type": 60, "one": 1}


def test_medians_interpolate_and_group_null_facilities(spark, scratch):
    res = [patient()]
    for i, minutes in enumerate((100, 151)):
        day = f"2024-0{i + 3}-01"
        end_h, end_m = divmod(minutes, 60)
        res.append(encounter(f"ed{i}", cls="EMER", start=f"{day}T00:00:00Z",
                             end=f"{day}T{end_h:02d}:{end_m:02d}:00Z", provider=None))
        res[-1].pop("serviceProvider")
        res.append(encounter(f"adm{i}", cls="IMP", start=f"{day}T05:00:00Z", end=f"{day}T23:00:00Z"))
    rows = warehouse(spark, scratch, res).cms111_measure.collect()
    assert len(rows) == 2
    assert {r["median_ed_time_minutes_overall"] for r in rows} == {125.5}
    assert {r["median_ed_time_minutes_by_facility"] for r in rows} == {125.5}


def test_orphan_facts_keep_null_patient_context(spark, scratch):
    res = base_resources() + [hba1c("o7", pid="nobody")]
    facts = {r["observation_id"]: r for r in warehouse(spark, scratch, res).fact_observation.collect()}
    assert facts["o7"]["gender"] is None and facts["o7"]["is_diabetic"] is None
    assert facts["o1"]["is_diabetic"] is True


def test_compat_ethnicity_takes_greatest_text_of_any_extension(spark, scratch):
    from carepulse.plans.staging import stg_patient

    wh = warehouse(spark, scratch, base_resources() + [patient()])
    fixed = stg_patient(wh.entries).collect()
    compat = stg_patient(wh.entries, compat=True).collect()
    # The same patient twice gives one row.
    assert [r["ethnicity"] for r in fixed] == ["Not Hispanic or Latino"]
    assert [r["ethnicity"] for r in compat] == ["White"]
