"""Film CSVs read by blocks against the same files read whole, on records made up for the test."""

import csv
import gzip
import io
import os
import random

import pytest

from cinelake.plans import landing as jobs
from cinelake.sinks.publish import TableStore
from cinelake.sources import csv_blocks, landing

HEADER = ["adult", "budget", "genres", "id", "overview", "production_companies", "release_date", "revenue", "title", "vote_average"]


def made_up_csv(seed: int, records: int) -> bytes:
    """Records with quoted line breaks, doubled and stray quotes, blank lines, short rows and a plot of many lines."""
    rng, out = random.Random(seed), io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(HEADER)
    parts = ["a", '"', ",", "\n", "\r\n", "é", '""', " ", "\n\n", '",\n"', "film"]
    for k in range(records):
        plot = "".join(rng.choices(parts, k=rng.choice([0, 3, 30]))) + "line\n" * (400 if k == records // 2 else 0)
        writer.writerow(["False", k, "[]", k, plot, "", "1999-01-01", "0.0", rng.choice(["T", 'say "hi"', "two\nlines"]), "7.5"])
        if k % 9 == 0:
            out.write('7,5" disk\n\n')
    return out.getvalue().encode("utf-8-sig")


@pytest.mark.parametrize("split, block", [(700, 4 << 20), (5000, 300), (1 << 27, 4 << 20)])
def test_blocks_give_the_rows_of_the_whole_file(spark, scratch_dir, monkeypatch, split, block):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", block)
    for k, path in enumerate(["a", "b/c", "d"]):
        os.makedirs(f"{scratch_dir}/in/{path}")
        with open(f"{scratch_dir}/in/{path}/movies_metadata.csv", "wb") as file:
            file.write(made_up_csv(k, (150, 40, 0)[k]))
    with open(f"{scratch_dir}/in/credits.csv", "wb") as file:
        file.write(b"id\n1\n")
    settings = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = csv_blocks.read_film_csvs(spark, f"{scratch_dir}/in")
        got = sorted(map(tuple, found.collect()), key=repr)
    finally:
        for name in settings:
            spark.conf.unset(name)
    files = landing.read_landing_folder(spark, f"{scratch_dir}/in")
    want = sorted(map(tuple, landing.film_rows(files).collect()), key=repr)
    assert len(want) > 190 and got == want


def test_folder_ingest_stages_what_the_file_ingest_does(spark, scratch_dir):
    for path, content in {"a/movies_metadata.csv": made_up_csv(1, 30), "movies_metadata.csv.gz": gzip.compress(made_up_csv(2, 20)), "README.txt": b"x"}.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/in/{path}"), exist_ok=True)
        with open(f"{scratch_dir}/in/{path}", "wb") as file:
            file.write(content)
    files = landing.read_landing_folder(spark, f"{scratch_dir}/in")
    by_file = jobs.run_landing_ingest(spark, files, TableStore(spark, f"{scratch_dir}/one"))
    by_block = jobs.run_folder_ingest(spark, f"{scratch_dir}/in", TableStore(spark, f"{scratch_dir}/two"))
    assert by_file.count() > 50 and sorted(map(tuple, by_file.collect()), key=repr) == sorted(map(tuple, by_block.collect()), key=repr)
    with open(f"{scratch_dir}/in/data.bin", "wb") as file:
        file.write(b"x")
    with pytest.raises(landing.LandingRejected):
        jobs.run_folder_ingest(spark, f"{scratch_dir}/in", TableStore(spark, f"{scratch_dir}/two"))
