"""Intermediate tables are deleted only if they were made while recorded and nothing needed reads them."""

from tabml.sources.tables import discard_work, path_exists, recorded_work, work_path, write_and_reread


def test_only_recorded_folders_that_are_not_read_are_deleted(spark):
    before = work_path(spark, "before", fresh=True)
    write_and_reread(spark.range(3), before)
    with recorded_work() as made:
        read = write_and_reread(spark.range(4), work_path(spark, "read", fresh=True))
        write_and_reread(spark.range(5), work_path(spark, "unread", fresh=True))
    kept, gone = made
    write_and_reread(spark.range(3), work_path(spark, "after", fresh=True))
    discard_work(made, read.where("id > 1"))
    assert made == [kept] and read.count() == 4
    assert path_exists(spark, before) and not path_exists(spark, gone)
