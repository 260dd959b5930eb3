"""Each text operator on small odd rows, against plain Python versions of what it computes."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import zipfile
import zlib

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldplan.functions import components
from fieldplan.llm import (
    decontamination, mixing, personal_data, quality, repeated_passages, simhash, token_counts, token_files, url_rules, web_archives,
)
from fieldplan.llm.tables import store
from fieldplan.session import fresh_path

COLUMNS = "doc_id long, text string, source string, row int, kept string"  # two names that the operators use themselves


def prose(seed: int, words: int) -> str:
    """Invented text: words of random syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["th", "er", "on", "an", "re", "é", "st"], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 400)
    near = base.replace(base.split()[200], "changed", 1)
    # Made-up contacts and a made-up key, only to be found.
    private = f"{prose(5, 60)} mail a.b@c.example.org_x@d.example or +1 (555) 555-0100, token = \"0123456789abcdef0123456789abcdef\" 10.0.0.256 10.0.0.1"
    return [None, "", base, base, near, prose(2, 300), prose(3, 40) + "\n" + base[:600], "The " * 500, private, "x" * 70_000, " a  b \n\n<|endoftext|>it's"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, [None, "a", "b"][i % 3], i, "k") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_token_counts_equal_the_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    for doc_id, row in by_id(token_counts.count_tokens(documents, path, limit=50)).items():
        text = texts[doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(text))
        assert count(text[:row.fitting_chars]) <= 50
        if row.over_limit:
            assert all(count(text[:end]) > 50 for end in range(row.fitting_chars + 1, min(len(text), row.fitting_chars + 12)))


def test_prefix_tables_answer_every_budget(spark):
    """Long texts without spaces, of digits, punctuation, several scripts and letters written as two characters."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = ["日本語、12テキスト。" * 9_000, "QmFz/ZTY0+" * 10_000, "a1\tb,c's\t" * 11_000, "e\u0301t'e\u0301,<|endoftext|>'re" * 12, ""]
    tables = store(token_counts.prefix_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path), "prefix-counts")
    for doc_id, counts in tables.collect():
        text = texts[doc_id]
        assert len(counts) == len(text) + 1 and counts[-1] == count(text)
        assert counts[:300] == [count(text[:end]) for end in range(min(len(text) + 1, 300))]
    for budget in (0, 7, 2_048):
        for doc_id, counts, fitting in tables.select("doc_id", "counts", token_counts.fitting_chars("counts", budget)).collect():
            assert fitting == max(end for end, n in enumerate(counts) if n <= budget)


def test_repeated_passages_equal_brute_force(documents, nothing, texts):
    seen: set[bytes] = set()
    cleaned = store(repeated_passages.remove_repeats(documents), "cleaned")
    left, found = by_id(cleaned), by_id(repeated_passages.removal_figures(cleaned))
    for doc_id, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        windows = [raw[i:i + 50] for i in range(len(raw) - 49)]
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(1 for part in bytes(gone).split(b"\0") if part)
        assert found[doc_id][1:] == (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert left[doc_id].kept == kept
        assert [i for start, end in left[doc_id].removed for i in range(start, end)] == [i for i, g in enumerate(gone) if g]
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_passages_of_rows_without_an_id_come_last(spark, monkeypatch):
    """Many small ranges and slices give the same answers as few large ones."""
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 100)
    passage = prose(60, 40)
    rows = [(None, passage), (None, passage), (7, passage + prose(61, 30)), (9, "x" + passage)]
    cleaned = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    size = len(passage.encode())
    left = sorted((r.doc_id or 0, r.n_bytes - len(r.kept)) for r in cleaned.collect())
    assert left == [(0, size), (0, size), (7, 0), (9, size)]


def test_smallest_documents_are_found_slice_by_slice(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED_AT_ONCE", 16)
    rng = random.Random(17)
    texts = sorted({bytes(rng.choices(b"ab\0\xff", k=rng.randint(6, 30))) for _ in range(80)}, key=lambda _: rng.random())
    docs = sorted(rng.choices(range(40), k=len(texts)))
    windows = [(text[i:i + 6], doc) for text, doc in zip(texts, docs) for i in range(len(text) - 5)]
    least = {window: doc for window, doc in sorted(windows, key=lambda w: -w[1])}
    found = repeated_passages.first_documents(texts, repeated_passages.np.array(docs), 6)
    assert found.tolist() == [least[window] for window, _ in windows]


def test_quality_figures_and_verdicts(documents, nothing, texts):
    rows = by_id(quality.quality_figures(documents))
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        assert (rows[doc_id].n_words, rows[doc_id].n_repeat_words) == (len(words), len(repeated))
    assert rows[2].kept and not rows[7].kept and not rows[0].kept
    assert {r.doc_id for r in quality.keep_good(documents).collect()} == {i for i, r in rows.items() if r.kept}
    assert quality.keep_good(nothing).columns == nothing.columns


def test_fitted_bands_tell_held_out_documents(spark, data_root):
    """Bands fitted on the labels of odd ids keep good documents of even ids and turn most bad ones away."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    bands = quality.fit_bands(docs, labels.filter("doc_id % 2 = 1"))
    judged = quality.quality_figures(docs, quality.QualityLimits(compression=bands)).filter("NOT base_failed")
    shares = judged.join(labels.filter("doc_id % 2 = 0"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, shares))[1] > 0.97 and dict(map(tuple, shares))[0] < 0.4
    assert quality.fit_bands(docs, labels.limit(0)) == quality.CompressionBands()


def test_bands_are_fitted_on_all_labels(spark):
    """A class that needs every one of 20,500 labels gets its own band."""
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality.fit_bands(docs, labels, class_rows=20_500) != quality.CompressionBands()


def test_rows_are_judged_by_their_own_text(spark):
    """Ids are missing or repeat; other columns have names that the operator uses."""
    good = prose(40, 300)
    rows = [(None, good, "a"), (1, "junk", "b"), (1, good, "c"), (2, None, "d")]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, ratio string"))
    assert sorted(r.ratio for r in kept.collect()) == ["a", "c"]


def test_compression_bands_reject_repetition_and_noise():
    limits = quality.QualityLimits()
    noise = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=4000))
    noise = " ".join(noise[i:i + 40] for i in range(0, 4000, 40))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [noise, prose(6, 900)]})
    (judged,) = quality.judge(iter([batch]), limits)
    assert judged["kept"].to_pylist() == [False, True]


def test_the_last_chunk_is_judged():
    """Ordinary text followed by made-up repetition or noise, all of it after the first 4,096 bytes."""
    start = prose(7, 1500).encode()[:4200].decode(errors="ignore")
    noise = random.Random(9)
    tails = [
        "again twice " * 320, " ".join("".join(chr(noise.randrange(33, 127)) for _ in range(40)) for _ in range(95)),
        prose(8, 700), "again twice " * 20,
    ]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": [f"{start} {tail}" for tail in tails]})
    (judged,) = quality.judge(iter([batch]), quality.QualityLimits())
    assert judged["base_failed"].to_pylist() == [False] * 4
    assert judged["kept"].to_pylist() == [False, False, True, True]


def test_fingerprints_and_groups_equal_brute_force(documents, nothing, texts):
    def plain(text: str) -> int:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = by_id(simhash.groups(documents))
    prints = [plain(text or "") for text in texts]
    assert all(rows[i].print & (1 << 64) - 1 == value for i, value in enumerate(prints))
    group = list(range(len(texts)))
    for _ in group:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert simhash.keep_one_of_each(nothing).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Ids are missing or repeat, with equal and with other texts; one column is named like a helper."""
    a, b, c = (prose(50 + i, 200) for i in range(3))
    rows = [(1, a, "a1"), (1, a, "a1"), (1, b, "b1"), (2, a, "a2"), (None, b, "b"), (None, c, "c"), (None, c, "c"), (3, None, "n"), (4, "", "n4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(4)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.place for r in kept.collect()) == ["a1", "b1", "c", "n"]
    named = {(r.doc_id, r.component_id) for r in simhash.groups(docs).collect()}
    assert named == {(1, 1), (2, 1), (None, 1), (None, None), (3, 3), (4, 3)}


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = list({c ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(0, 5)))) for c in centres for _ in range(12)})
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = simhash.links(spark.createDataFrame(rows, "print long, doc_id long"))
    reached = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    group = list(range(len(prints)))
    for _ in range(12):
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [reached.get(i, i) for i in range(len(prints))] == group


def test_benchmark_items_are_found_in_long_documents(spark, nothing):
    item, other = prose(11, 30), prose(12, 30)
    long = f"{prose(13, 3000)} {item.upper()} {prose(14, 3000)}"
    half = " ".join(item.split()[:15])
    docs = spark.createDataFrame([(1, long), (2, f"{prose(15, 80)} {half}"), (3, None), (4, ""), (5, item), (5, item), (5, "clean"), (None, item), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short"), (5, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} >= {(1, 1), (5, 1)}
    left = decontamination.drop_leaks(docs, items).select("doc_id", F.substring("text", 1, 5)).collect()
    assert sorted(left, key=str) == sorted([(2, prose(15, 80)[:5]), (3, None), (4, ""), (5, "clean"), (None, None)], key=str)
    assert decontamination.drop_leaks(nothing, items).columns == nothing.columns


def test_leaks_equal_brute_force_for_items_of_any_length(spark):
    """Items of one to fourteen words, some sharing a phrase, planted whole or nearly whole between invented words."""
    rng = random.Random(21)
    common = prose(22, 6).split()
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 15)} | {n: common + [f"tail{n}"] * (n % 3) for n in range(20, 30)}
    docs = {i: prose(30 + i, 40).split() for i in range(60)}
    for i, words in docs.items():
        for item in rng.sample(list(items.values()), 2):
            words[rng.randrange(len(words)):0] = item[:len(item) - rng.randrange(2)] if len(item) > 1 else item

    def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    expected = set()
    for item_id, words in items.items():
        size = min(len(words), 5)
        wanted = shingles(words, size)
        expected |= {(i, item_id, len(wanted & shingles(doc, size)), len(wanted)) for i, doc in docs.items()}
    expected = {row for row in expected if row[2] >= 0.8 * row[3]}
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(words)) for i, words in rows.items()], f"{key} long, text string")
    found = decontamination.find_leaks(table(docs, "doc_id"), table(items, "item_id"))
    assert {tuple(r)[:4] for r in found.collect()} == expected
    assert {item for _, item, _, _ in expected} >= set(range(1, 7))


def test_url_rules(spark):
    urls = ["https://A.example.ORG/es/1", "http://example.org/en/12", "http://x.org", "http://x.org/y?z", "http://spam-farm.example.net/", None, "no url", "https://badorg/es/", "http://c.com/de/?a://b.org/"]
    judged = {r.url: r for r in url_rules.judge_urls(
        spark.createDataFrame([(u,) for u in urls + urls[:2]], "url string"), url_rules.rule_table(spark, url_rules.PLACES + url_rules.PATTERNS)
    ).collect()}
    expected = {
        urls[0]: ("a.example.org", "/es/1", "example.org/es/", "block"), urls[1]: ("example.org", "/en/12", "example.org/en/1", "block"),
        urls[2]: ("x.org", "", None, "allow"), urls[3]: ("x.org", "/y", "org/", "allow"), urls[4]: ("spam-farm.example.net", "/", None, "block"),
        "": ("", "", None, "allow"), "no url": ("", "", None, "allow"), urls[7]: ("badorg", "/es/", None, "allow"), urls[8]: ("c.com", "/de/", "com/de/", "block"),
    }
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in judged.items()} == expected


def test_filter_lines_find_what_their_patterns_match(spark, tmp_path):
    """A made-up list: the index must find the same URLs as trying every line on every URL."""
    lines = ["||ads.example^", "/banner/*/img^", "|https://x.example/exact|", "@@||good.ads.example^", "track", "^promo^", "-ad-300x250."]
    path = tmp_path / "filters.txt"
    path.write_text("! a comment\n\n" + "\n".join(lines))
    rules = url_rules.read_filters(spark, str(path))
    expected = {
        "http://ads.example/": "||ads.example^", "https://www.ads.example:80/x": "||ads.example^", "http://badads.example/": None, "http://ads.example.org/": None,
        "http://h/banner/a/b/img?x": "/banner/*/img^", "http://h/banner/images": None, "https://x.example/exact": "|https://x.example/exact|",
        "https://x.example/exactly": None, "http://h/Backtracking": "track", "http://h/?promo=1": "^promo^", "http://h/promos": None, "http://h/my-ad-300x250.gif": "-ad-300x250.",
    }
    judged = url_rules.judge_urls(spark.createDataFrame([(u,) for u in expected], "url string"), rules).collect()
    assert {r.url: r.pattern_rule for r in judged} == expected
    assert all((r.verdict == "block") == bool(r.pattern_rule) for r in judged)
    assert {r.name: r.tokens for r in rules.collect()}["/banner/*/img^"] == ["banner", "img"]


def test_token_files_round_trip(spark, documents, nothing, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_sequences(documents, fresh_path(spark, "sequences"), path, length=16)
    rows = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    start = 0
    assert [r.doc_id for r in rows] == sorted([*range(len(texts)), 5])
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert token_files.tokenize_documents(nothing, path).count() == 0


def test_single_sequences_are_fetched_from_mapped_files(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_sequences(documents, fresh_path(spark, "sequences"), path, length=16)
    for file in files.collect():
        reader = token_files.SequenceReader(file.path)
        stream = [i for _, _, ids in token_files.documents_in(file.path) for i in ids.tolist()]
        before = pa.total_allocated_bytes()
        for i in (len(reader) - 1, 0, len(reader) // 2):
            found = reader[i]
            real = found["input_ids"].filter(found["is_real"]).to_pylist()
            assert len(found["input_ids"]) == 16 and real == stream[16 * i:16 * i + 16]
            assert len(found["doc_ids"]) == found["is_start"].true_count
        del found
        assert pa.total_allocated_bytes() - before < 4_096  # the sequences themselves are views
        with pytest.raises(IndexError):
            reader[len(reader)]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://b/", ""), (4, "http://c/\n", "<p>é</p>"), (5, "http://d/", "x" * 100_000), (None, "http://e/", "<b>")]
    packages = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_path(spark, "archives"))
    rows = by_id(web_archives.read_archives(packages))
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(raw), web_archives.payload_digest(raw))
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 1), 5: ("response", None), None: ("response", None),
    }


def test_full_packages_lose_no_page(spark):
    """One task fills many packages; the addresses, made up for the test, look like parts of an index."""
    urls = ["http://a/{id}", "!meta", "b {\u2028c", "http://d/ {x"]
    pages = spark.createDataFrame([(i, urls[i % 4], str(i) * 10) for i in range(20)], "page_id long, url string, html string").coalesce(1)
    packages = web_archives.write_archives(pages, fresh_path(spark, "archives"), package_bytes=50)
    assert packages.count() > 3
    assert sorted(r.page_id for r in web_archives.read_archives(packages).collect()) == list(range(20))


def test_packages_made_by_others_are_read(spark, tmp_path):
    """A made-up package: two archive files, one of them plain, a packed index, a gzipped one, and loosely written headers."""

    def response(url: str, body: str) -> bytes:
        http = f"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n{body}"
        return f"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID:<urn:uuid:{body}>\r\nWARC-Target-URI: {url}\r\nContent-Type: application/http;msgtype=response\r\nContent-Length:  {len(http)}\r\n\r\n{http}\r\n\r\n".encode()

    def line(name: str, offset: int, record: bytes) -> str:
        return f'org,example)/ 20240101000000 {{"url": "x", "filename": "{name}", "offset": "{offset}", "length": {len(record)}}}\n'

    one, two, three = gzip.compress(response("http://a/", "one")), gzip.compress(response("http://b/", "two")), response("http://c/", "three")
    path = tmp_path / "made.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc.gz", one + two)
        package.writestr("archive/b.warc", three)
        package.writestr("indexes/index.idx", "!meta 0 {}", zipfile.ZIP_DEFLATED)
        package.writestr("indexes/index.cdxj", line("a.warc.gz", 0, one) + line("a.warc.gz", len(one), two), zipfile.ZIP_DEFLATED)
        package.writestr("indexes/more.cdx.gz", gzip.compress(b'!meta 0 {"format": "cdxj"}\n') + gzip.compress(line("b.warc", 0, three).encode()))
    records = web_archives.package_records(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert sorted((r.url, bytes(r.payload), r.payload_bytes) for r in records) == [("http://a/", b"one", 3), ("http://b/", b"two", 3), ("http://c/", b"three", 5)]


def test_large_directories_are_read():
    """Every size and offset moved to the ZIP64 field, as in packages beyond 4 GiB."""
    packed = io.BytesIO()
    limit, zipfile.ZIP64_LIMIT = zipfile.ZIP64_LIMIT, 0
    try:
        with zipfile.ZipFile(packed, "w") as package:
            package.writestr("first", b"12345")
            package.writestr("second", b"abc")
    finally:
        zipfile.ZIP64_LIMIT = limit
    reader = web_archives.PackageReader(pa.BufferReader(packed.getvalue()))
    assert (reader.read("first", 1, 3), reader.read("second")) == (b"234", b"abc")


def test_mixing_targets_and_draws(spark, documents, nothing):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 10), (None, 90)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1: "c" stops at 30 and the other three share 270 by weight.
    assert targets == pytest.approx({"a": 67.5, "b": 135.0, "c": 30.0, None: 67.5})
    drawn = by_id(mixing.draw(documents))
    assert all(r.copies <= 3 and r.taken == r.copies * r["size"] for r in drawn.values())
    mixed = mixing.mix_documents(documents)
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert mixed.columns == documents.columns
    assert counts == {i: r.copies * (2 if i == 5 else 1) for i, r in drawn.items() if r.copies}
    assert mixing.draw(nothing).count() == 0


def test_personal_data_spans(documents, nothing, texts):
    rows = by_id(personal_data.find_personal_data(documents))
    found = [(s.kind, texts[8][s.start:s.end]) for s in rows[8].spans]
    assert found[:4] == [("email", "a.b@c.example.org"), ("email", "_x@d.example"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 555-0100")]
    assert len(rows) == len(texts) and not any(rows[i].spans for i in (0, 1, 2, 9))
    assert personal_data.find_personal_data(nothing).count() == 0


def test_votes_reveal_reliable_labelers():
    """Made-up votes: three labelers agree on what is a secret, the last one votes at random."""
    counts = {(True, True, True, True): 40, (True, True, True, False): 40, (False, False, False, True): 100, (False, False, False, False): 100, (True, False, False, False): 5}
    likely, reliability = personal_data.weigh_votes(counts)
    assert likely[(True, True, True, False)] > 0.95 > 0.05 > likely[(False, False, False, True)]
    assert reliability[1].hits > 0.9 and abs(reliability[3].hits - 0.5) < 0.1


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_mix_meets_its_targets(spark, data_root, size):
    """Sources of some fifty documents each still take about the words they should."""
    drawn = mixing.draw(spark.read.parquet(f"{data_root}/{size}/documents.parquet"))
    sources = drawn.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("size").alias("largest")).collect()
    missed = {r.source: r.taken / r.target for r in sources if r.target and abs(r.taken - r.target) > max(0.05 * r.target, r.largest)}
    assert not missed and sum(r.taken for r in sources) == pytest.approx(sum(r.target for r in sources), rel=0.02)
