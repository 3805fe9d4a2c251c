"""Zones are listed and promoted whole, whatever their objects are called."""

from tidelake.plans.ingest import promote_files
from tidelake.sources.files import list_objects


def test_names_with_a_leading_mark_are_listed_and_promoted(spark, tmp_path):
    bronze, silver = tmp_path / "bronze", tmp_path / "silver"
    (bronze / "_deep").mkdir(parents=True)
    silver.mkdir()
    for name in ("_u.csv", "a b.csv", "kept.csv", ".x", "_deep/c.csv", ".landing-1"):
        (bronze / name).write_bytes(name.encode())
    (silver / "kept.csv").write_bytes(b"older")
    listed = {r.name: r.size_bytes for r in list_objects(spark, str(bronze)).collect()}
    assert listed == {"_u.csv": 6, "a b.csv": 7, "kept.csv": 8, ".x": 2, "_deep/c.csv": 11}
    promote_files(spark, str(bronze), str(silver), str(tmp_path / "manifest")).collect()
    assert (silver / "_u.csv").read_bytes() == b"_u.csv"
    assert (silver / "a b.csv").read_bytes() == b"a b.csv"
    assert (silver / "kept.csv").read_bytes() == b"older"
    assert not (silver / "c.csv").exists()
