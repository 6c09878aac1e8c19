"""Storing the tables of a report."""

from threading import Barrier

from lapselab.plans.profiles import store_reports


class Meeting:
    """A table whose write begins once the other tables' writes begin too."""

    def __init__(self, rows, barrier):
        self.rows, self.barrier = rows, barrier

    @property
    def write(self):
        self.barrier.wait(timeout=30)
        return self.rows.write


def test_tables_of_a_report_are_stored_side_by_side(spark, tmp_path):
    barrier = Barrier(2)
    parts = {name: Meeting(spark.range(n), barrier) for name, n in (("columns", 3), ("target", 5))}
    stored = store_reports(spark, parts, str(tmp_path))
    assert [tuple(r) for r in stored.collect()] == [("columns", 3), ("target", 5)]
