import pytest

from barwise.llm import near_dedup


def test_links_grow_with_the_documents_of_a_group(spark, monkeypatch):
    # Made-up texts: 120 near copies, each with a word of its own, that are searched in 30 blocks.
    words = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{words} own{i}") for i in range(120)], "doc_id long, text string")
    sizes = []

    def counted(df, name, ids_only=False):
        rows = near_dedup_written(df, name, ids_only)
        if name == "links":
            sizes.append(rows.count())
        return rows

    near_dedup_written = near_dedup.written
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    monkeypatch.setattr(near_dedup, "written", counted)
    found = near_dedup.near_duplicate_groups(docs, 2).collect()
    assert {r["component_id"] for r in found} == {0}
    assert max(sizes) < 6 * 120


@pytest.mark.parametrize("n", [1, 25])
def test_a_document_keeps_one_link_to_lesser_ones(spark, monkeypatch, n):
    # Made-up sketches: document 100 shares a large bucket with each of n others.
    monkeypatch.setattr(near_dedup, "BLOCK", 1)
    bands = [(100, list(range(n)))] + [(i, [i]) for i in range(n)]
    sets = spark.createDataFrame(
        [(d, 5, bytes(2 * near_dedup.REGISTERS), b) for d, b in bands],
        "doc_id long, n_shingles long, sketch binary, bands array<long>",
    )
    links = {(r["a"], r["b"]) for r in near_dedup._candidate_links(sets).where("a <> b").collect()}
    assert links == {(0, 100)} | {(0, i) for i in range(1, n)}
