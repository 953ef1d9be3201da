"""Files whose columns or encodings differ, written by the test."""

import gzip

import pytest

from reelscope import schemas
from reelscope.sources import reviews, title_list


def review_file(path, columns, rows):
    text = "\n".join(["\t".join(columns), *("\t".join(r.get(c, "") for c in columns) for r in rows)]) + "\n"
    path.write_bytes(gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode())


def test_columns_by_header(spark, tmp_path):
    columns = schemas.REVIEW_COLUMNS
    rows = [{"review_id": f"R{k}", "product_title": f'"Film {k} (2004)', "star_rating": "4", "review_body": "é"} for k in range(6)]
    review_file(tmp_path / "a.tsv", columns, rows[:2])
    review_file(tmp_path / "b [x] 1%.tsv.gz", columns[::-1], rows[2:4])
    # Lacks some columns and has an unknown one.
    review_file(tmp_path / "c.tsv", ["star_rating", "product_title", "extra", "review_id", "review_body"], rows[4:])
    (tmp_path / "empty.tsv").write_bytes(b"")
    got = reviews.read_review_files_by_header(spark, str(tmp_path))
    assert got.columns == ["file_name", *columns]
    assert sorted((r.review_id, r.product_title, r.star_rating, r.review_body, r.vine) for r in got.collect()) == [
        (r["review_id"], r["product_title"], "4", "é", None) for r in rows
    ]
    review_file(tmp_path / "d.tsv", ["star_rating", "star_rating"], [])
    with pytest.raises(ValueError, match="twice"):
        reviews.read_review_files_by_header(spark, str(tmp_path))


def test_each_file_in_its_encoding(spark, tmp_path):
    lines = ["12,1999,Café Tide, The", "13,NULL, “Œuvre” – 5 € ", "14,x,plain", "", "15,2000,"]
    for name, encoding in {"old": "cp1252", "new": "utf-8"}.items():
        (tmp_path / f"{name}.txt").write_bytes("\n".join(lines).encode(encoding))
    want = [(12, 1999, "Café Tide, The"), (13, None, " “Œuvre” – 5 € "), (14, None, "plain"), (15, 2000, None)]
    got = title_list.read_title_files(spark, str(tmp_path), commas="keep", encoding="detect")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(want * 2, key=lambda r: r[0])
