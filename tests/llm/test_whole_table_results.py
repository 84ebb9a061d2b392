"""The queries over whole tables, against plain statements of what each column holds."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from railyard.llm import (
    decontamination,
    line_dedup,
    piece_encoding,
    periodic_runs,
    ranked_search,
    secret_scan,
    sharding,
    simhash,
    texts,
    token_counts,
    top_products,
    toxicity,
    warc,
)

from .test_periodic_runs import plain_collapse, plain_runs
from .test_ranked_search import plain_ranking
from .test_simhash import plain_fingerprint

BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def documents(folder):
    return [(row["doc_id"], row["text"] or "") for row in table(folder, "documents")]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def same(found, expected, columns):
    rows = [tuple(row[name] for name in columns) for row in found.collect()]
    assert sorted(map(str, rows)) == sorted(map(str, expected))


def test_benchmark_leaks(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in table(folder, "benchmark"):
        own = word.findall(lower(item["text"] or ""))
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[at : at + size])].add(str(item["item_id"]))
    sizes = {len(window) for window in windows}
    expected = []
    for doc, text in documents(folder):
        own = word.findall(lower(text))
        hit, items = set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        expected.append((doc, len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    same(decontamination.benchmark_leaks(spark, folder), expected, columns)


def test_document_lines(spark, folder):
    docs = documents(folder)
    keys = [[lower(line).strip(BLANKS) for line in text.split("\n")] for _, text in docs]
    holders = defaultdict(list)
    for (doc, _), own in zip(docs, keys):
        for key in {key for key in own if len(key) >= 20}:
            holders[key].append(doc)
    keeper = {key: max((doc for doc in found if doc is not None), default=None) for key, found in holders.items() if len(found) >= 3}
    expected = []
    for (doc, text), own in zip(docs, keys):
        kept = [line for line, key in zip(text.split("\n"), own) if keeper.get(key, doc) == doc]
        expected.append((doc, len(own), len(own) - len(kept), sha("\n".join(kept))))
    same(line_dedup.document_lines(spark, folder), expected, ["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def test_document_secrets(spark, folder):
    rules = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc, text in documents(folder):
        spans = [
            (match.start(), place, match.end())
            for place, (_, pattern, group, least) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= least
        ]
        counts = Counter(place for _, place, _ in spans)
        listed = ",".join(f"{rules[place][0]}:{start}:{end}" for start, place, end in sorted(spans))
        expected.append((doc, counts[0], counts[1], counts[2], sha(listed)))
    assert any(row[1] != row[2] for row in expected)
    same(secret_scan.document_secrets(spark, folder), expected, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"])


def test_nearest_embeddings(spark, folder):
    vectors = {}
    for row in table(folder, "embeddings"):
        values = row["embedding"]
        if row["vec_id"] is not None and values is not None and all(x is not None and abs(x) < float("inf") for x in values):
            vectors[row["vec_id"]] = [int(64 * x // 1) for x in values]
    expected = []
    for query in (vec for vec in vectors if vec % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[query], found)), vec) for vec, found in vectors.items() if vec != query]
        expected += [(query, rank, vec, -score) for rank, (score, vec) in enumerate(sorted(scores)[:20], 1)]
    same(top_products.nearest_embeddings(spark, folder), expected, ["query_id", "rank", "vec_id", "score"])


def test_encoded_documents(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=texts.tokenizer_file("piece_bpe_32k.model"))
    expected = []
    for doc, text in documents(folder):
        ids = model.encode(text, add_bos=True, add_eos=True)
        expected.append((doc, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(model.decode(ids))))
    same(piece_encoding.encode_documents(spark, folder), expected, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def test_token_counts(spark, folder):
    encoder = tokenizers.Tokenizer.from_file(texts.tokenizer_file("word_bpe_49k.json"))
    encoder.no_padding()
    encoder.no_truncation()
    expected = []
    for doc, text in documents(folder):
        count = len(encoder.encode(text, add_special_tokens=False).ids)
        expected.append((doc, len(text.encode()), count, count > 2048))
    same(token_counts.document_token_counts(spark, folder), expected, ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def test_shards(spark, folder):
    docs = documents(folder)
    rows = sharding.document_shards(spark, folder).collect()
    described = [(doc, len(text.encode()) + 1, zlib.crc32(text.encode())) for doc, text in docs]
    assert sorted(map(str, described)) == sorted(str((row.doc_id, row["size"], row.text_crc32)) for row in rows)
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(16)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {row.law for row in rows} == {"rows"} and {row.grown_shard for row in rows} == {None}
    counts = [len(own) for own in slots.values()]
    assert max(counts) - min(counts) <= 1


def test_components(spark, folder):
    docs = documents(folder)
    values = [plain_fingerprint(text) for _, text in docs]
    distinct = list(dict.fromkeys(values))
    part = {value: value for value in distinct}
    for at, one in enumerate(distinct):
        for other in distinct[:at]:
            if (one ^ other).bit_count() <= 3 and part[one] != part[other]:
                old, new = part[one], part[other]
                part = {value: new if own == old else own for value, own in part.items()}
    smallest = {}
    for (doc, _), value in zip(docs, values):
        if doc is not None:
            smallest[part[value]] = min(doc, smallest.get(part[value], doc))
    expected = [(doc, f"{value:016x}", smallest.get(part[value])) for (doc, _), value in zip(docs, values)]
    same(simhash.document_components(spark, folder), expected, ["doc_id", "fingerprint", "component_id"])


def test_toxicity_columns(spark, data_root):
    rows = toxicity.document_toxicity(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc for doc, _ in documents(os.path.join(data_root, "sf0.01")))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)


def test_archived_pages(spark, folder):
    pages = [(row["page_id"], (row["html"] or "").encode()) for row in table(folder, "pages")]
    largest = {}
    for page, html in pages:
        if page is not None and len(html) >= 1000:
            largest[html] = max(page, largest.get(html, page))
    expected = []
    for page, html in pages:
        refers = largest.get(html, page)
        revisit = refers != page
        kind = "revisit" if revisit else "response"
        expected.append((page, len(html), hashlib.sha1(html).hexdigest(), kind, refers if revisit else None))
    same(warc.archived_pages(spark, folder), expected, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def test_benchmark_neighbours(spark, folder):
    items = [(row["item_id"], row["text"]) for row in table(folder, "benchmark")]
    expected = plain_ranking(documents(folder), list(dict.fromkeys(items)))
    same(ranked_search.benchmark_neighbours(spark, folder), expected, ["item_id", "rank", "doc_id", "score"])


def test_document_runs(spark, folder):
    docs = [(doc, " ".join(text.split(" ")[:60]) * (1 + (doc or 0) % 3)) for doc, text in documents(folder)]
    expected = []
    for doc, text in docs:
        own = [word for word in re.split(f"[{BLANKS}]+", text) if word]
        runs = plain_runs(own)
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        expected.append((doc, len(runs), *longest, sha(listed), sha(plain_collapse(own, runs))))
    found = periodic_runs.document_runs(spark.createDataFrame(docs, "doc_id long, text string"))
    same(found, expected, found.columns)
