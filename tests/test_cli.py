"""Reports written by the command-line jobs, read back."""

import os
import tempfile

from conftest import data_dir

from flockstat import cli


def fresh(spark):
    # Observations register with their session; Spark ML jobs later run in a
    # session that holds them fail to serialise, so these tests use their own.
    return spark.newSession()


def _read(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_output_folder_must_not_exist(spark):
    spark = fresh(spark)
    root = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="flockstat-cli-exists-")
    try:
        cli.run(spark, "post_type_counts", root, out, {})
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)
    else:
        raise AssertionError("writing into an existing folder must fail")


def test_location_rows_keep_empty_location(spark):
    from flockstat.plans import locations
    spark = fresh(spark)
    # Made-up export lines: one profile with an empty location, one with a town.
    tw = spark.createDataFrame([(1, "f", "a,t,x,1,x,x"), (2, "f", "b,t,x,2,x,x")],
                               "line_no bigint, file string, line string")
    us = spark.createDataFrame([(1, "f", "a,1,2,x,x"), (2, "f", 'b,B,"Macon, GA",x,x')],
                               "line_no bigint, file string, line string")
    rows = locations.matched_tweet_rows(tw, us)
    out = os.path.join(tempfile.mkdtemp(prefix="flockstat-rows-"), "rows")
    locations.write_location_rows(rows, out)
    back = sorted(tuple(r) for r in locations.read_location_rows(spark, out).collect())
    assert back == sorted(tuple(r) for r in rows.collect())
    assert ("", 1, "a,t,x,1,x,x") in back
