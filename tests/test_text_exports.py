"""From plain text exports to typed tables, on lines made up for the test."""

import pytest

from flockstat import cli

EXPORTS = {"tweet_lines": {"t1.csv": "Handle,Tweet\n\nann,a,b,0,7,x,1", "t2.csv": "bob,hi,0,+3,x,2\n"},
           "user_lines": {"u.csv": 'ann,Ann,"Macon, GA",1,x\n'},
           "post_history_lines": {"p.xml": '<posthistory>\r\n  <row Id="1" PostHistoryTypeId="2" Text="x" />\r\n'}}


def test_exports_are_loaded_and_ingested(spark, tmp_path):
    for name, files in EXPORTS.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        for file, text in files.items():
            (tmp_path / "in" / name / file).write_text(text, newline="")
    lines = str(tmp_path / "lines")
    cli.run(spark, "load_text_exports", str(tmp_path / "in"), lines, {})
    read = {}
    for job in ("ingest_tweets", "ingest_users", "ingest_post_history"):
        cli.run(spark, job, lines, str(tmp_path / job), {})
        read[job] = spark.read.parquet(str(tmp_path / job)).orderBy("line_no").collect()
        with pytest.raises(Exception, match="(?i)exist"):
            cli.run(spark, job, lines, str(tmp_path / job), {})
    assert [(r.line, r.handle, r.text, r.favs) for r in read["ingest_tweets"]] == [
        ("Handle,Tweet", "Handle", "", None), ("", "", "", None), ("ann,a,b,0,7,x,1", "ann", "ab", 7), ("bob,hi,0,+3,x,2", "bob", "hi", 3)]
    assert [(r.line_no, r.handle, r.location_raw) for r in read["ingest_users"]] == [(0, "ann", '"Macon GA"')]
    assert [(r.post_history_type_id, r.text) for r in read["ingest_post_history"]] == [(None, None), ("2", "x")]
