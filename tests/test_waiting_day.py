"""The day of a run over waiting files comes from their names."""

import datetime as dt

from shelfrank.plans.inputs import latest_waiting_day, waiting_inputs


def test_latest_day_is_the_last_one_with_a_line(spark, tmp_path):
    # Made-up files: one day arrived empty, and one name has digits that are no date.
    for name, text in (("20240301", "1|20240301T100000+0100|a|p|1\n"), ("20240302_2", "2|20240302T100000+0100|a|p|1\n"), ("20240303", ""), ("20249999", "x")):
        (tmp_path / f"transactions_{name}.data").write_text(text)
    (tmp_path / "reference_prod-a_20240304.data").write_text("p|1.00\n")
    assert latest_waiting_day(waiting_inputs(spark, [str(tmp_path)]).sales) == dt.date(2024, 3, 2)
