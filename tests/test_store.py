"""Write-once storage: restarts skip committed work, readers see whole runs only."""

from marketlens.sources.store import (RunPublisher, read_markers, read_published,
                                      write_once)


def test_write_once_skips_a_committed_key(spark, scratch):
    df = spark.range(3)
    first = write_once(df, scratch, "g", "k")
    second = write_once(spark.range(10), scratch, "g", "k")
    assert first == second
    assert spark.read.parquet(first).count() == 3
    assert set(read_markers(spark, scratch, "g")) == {"k"}


def test_readers_follow_the_latest_committed_run(spark, scratch):
    one = RunPublisher(spark, scratch, "20270101T000000-a")
    one.write("t", spark.range(2))
    one.commit()
    two = RunPublisher(spark, scratch, "20270102T000000-b")
    two.write("t", spark.range(5))
    # Not committed yet: readers still see the first run.
    assert read_published(spark, scratch, "t").count() == 2
    two.commit()
    assert read_published(spark, scratch, "t").count() == 5


def test_latest_run_is_the_one_committed_last(spark, scratch):
    for run, rows in (("run-9", 2), ("run-10", 5)):
        pub = RunPublisher(spark, scratch, run)
        pub.write("t", spark.range(rows))
        pub.commit()
    assert read_published(spark, scratch, "t").count() == 5
    assert read_published(spark, scratch, "t", run="run-9").count() == 2


def test_restarted_run_resumes(spark, scratch):
    run = "20270103T000000-c"
    first = RunPublisher(spark, scratch, run)
    first.write("a", spark.range(4))
    # A new process for the same run finds "a" done and writes only "b".
    again = RunPublisher(spark, scratch, run)
    assert set(again.done) == {"a"}
    assert again.write("a", spark.range(100)).count() == 4
    again.write("b", spark.range(1))
    again.commit()
    assert read_published(spark, scratch, "b").count() == 1
