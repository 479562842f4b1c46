"""Text operators against brute force on small, odd tables. All texts are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from ridestream.llm import byte_bpe, exact_copies, language_mix, near_copies, packing, passages, quality, repeats
from ridestream.llm import surrogates, toxicity
from ridestream.llm.chunks import PATTERN, ChunkEncoder
from ridestream.llm.induced import agreeing, suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, length long, id long"
SYLLABLES = "ba ke li mo nu ra se ti vo wu".split()


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Nulls, blanks, copies, near copies, shared passages, one long text and odd characters."""
    base, passage = sentence(1, 120), sentence(2, 70)
    near = base.split()
    near[60] = "changed"
    return [None, "", " \t\n", base, base, base.replace(" ", "  "), " ".join(near), base.upper(),
            f"{sentence(3, 30)} {passage} {sentence(4, 30)}", f"{passage} {sentence(5, 40)}", passage[:49], passage[:50],
            "one two", "ONE two", "a" * 300, "b" + "a" * 200, "naïve – 日本語 🙂\x1c ok", sentence(6, 5000), "same line\n" * 90]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids in mixed order, and columns whose names the operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, f"host{i % 3}" if i % 4 else None, None, "x", 1, 2) for i, text in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def removed(units: list, size: int, seen: set) -> list[bool]:
    gone = [False] * len(units)
    own = [tuple(units[i:i + size]) for i in range(len(units) - size + 1)]
    for i, window in enumerate(own):
        if window in seen:
            gone[i:i + size] = [True] * size
    seen.update(own)
    return gone


def test_repeated_strings(docs, texts, empty):
    got, seen = by_id(repeats.repeat_report(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = removed(list(data), 50, seen)
        left = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(data), sum(gone), hashlib.sha256(left).hexdigest())
    assert repeats.repeat_report(empty).count() == 0


def test_a_string_in_many_documents_is_sorted_once(spark):
    passage, counts = sentence(7, 60), []
    for copies in (3, 40):
        pieces = repeats.shared_pieces(repeats.keyed_texts(
            spark.createDataFrame([(i, passage) for i in range(copies)], "doc_id long, text string")))
        different = repeats.different_pieces(pieces).collect()
        assert {(row.earliest, row.latest) for row in different} == {(0, copies - 1)}
        assert pieces.count() == copies * len(different)
        counts.append(len(different))
    assert counts[0] == counts[1]


def test_rows_that_share_an_id_keep_their_own_strings(spark):
    first, second = sentence(21, 40), sentence(22, 40)
    rows = [(1, first), (2, first), (2, second), (2, second), (3, second + " end")]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == [
        (1, first), (2, ""), (2, second), (2, second), (3, " end")]


def test_repeated_passages(docs, texts, empty):
    got, seen = by_id(passages.passage_report(docs)), set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = removed(words, 50, seen)
        left = b" ".join(w for w, g in zip(words, gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), sum(gone), hashlib.sha256(left).hexdigest())
    assert passages.passage_report(empty).count() == 0


def test_suffixes_are_sorted():
    draw = np.random.default_rng(1)
    for _ in range(50):
        text = np.concatenate([np.append(draw.integers(1, 4, draw.integers(1, 60)), 0) for _ in range(3)]).astype(np.uint8)
        order, data = suffix_order(text, 56), text.tobytes()
        heads = [data[i:i + 50].ljust(50, b"\0") for i in order]
        assert sorted(order) == list(range(len(text))) and heads == sorted(heads)
        assert agreeing(text, order, 50).tolist() == [False] + [a == b for a, b in zip(heads, heads[1:])]


def test_exact_copies(docs, texts, empty):
    # One counter forces frequent texts through the broadcast, many leave all to it.
    for counters in (1, 3, 1000):
        got, groups = by_id(exact_copies.mark_copies(docs, counters)), {}
        for i, text in enumerate(texts):
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
        for text, ids in groups.items():
            for i in ids:
                assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
                assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert {r.doc_id for r in exact_copies.drop_copies(docs, counters).collect()} == {min(ids) for ids in groups.values()}
    assert exact_copies.mark_copies(empty).count() == 0


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "same")] * 40 + [(2, "other")], "doc_id long, text string")
    assert exact_copies.mark_copies(rows, 2).where("kept").count() == 2
    assert exact_copies.drop_copies(rows, 2).count() == 2


def test_byte_bpe_equals_merging_and_decodes(docs, texts, empty):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_file())
    merging = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs))
    for row in encoded.collect():
        assert row.ids == merging.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    assert byte_bpe.token_digests(empty).count() == 0
    encoder, draw = byte_bpe.PrefixEncoder(ranks), random.Random(3)
    chunked = ChunkEncoder(encoder.encode)
    for _ in range(500):
        text = "".join(draw.choices(["a", "th", " ", "  ", "\n", "'s", "é", "1", "%%", "ing", "\x85"], k=20))
        assert np.frombuffer(chunked.encode(text), "<u4").tolist() == merging.encode_ordinary(text)


def test_edited_encodings_equal_fresh_ones():
    encoder, draw = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(byte_bpe.vocabulary_file())), random.Random(4)
    for _ in range(40):
        data = "".join(draw.choices("abetionr", k=500)).encode()
        encoding, start = byte_bpe.EditableEncoding(encoder, data), draw.randrange(200)
        encoding.replace(start, start + 7, b"tion")
        encoding.append(b"ing")
        assert encoding.data == data[:start] + b"tion" + data[start + 7:] + b"ing"
        assert encoding.ids() == encoder.encode_bytes(encoding.data)


def test_packing_fills_sequences(docs, texts, empty):
    rows = packing.packed_documents(docs, capacity=64).toPandas()
    ids = {i: byte_bpe.PrefixEncoder(byte_bpe.read_ranks(byte_bpe.vocabulary_file())).encode(t or "") + [0] for i, t in enumerate(texts)}
    for row in rows.itertuples():
        piece = np.asarray(ids[row.doc_id][row.start:row.start + row.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == row.ids_crc32
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 64
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    assert packing.packed_documents(empty).count() == 0


def test_fullest_combination_is_the_best():
    draw = random.Random(5)
    for _ in range(50):
        counts, room = {draw.randrange(2, 12): draw.randrange(1, 4) for _ in range(4)}, draw.randrange(5, 40)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(k * length for length, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[length] for length, k in chosen.items())


def test_quality_counts_and_host_verdict(spark, docs, texts, empty):
    got = by_id(quality.judge(docs))
    for i, text in enumerate(texts):
        words, places = (text or "").encode().split(), {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k:k + 3]), []).append(k)
        repeated = len({k + j for found in places.values() if len(found) > 1 for k in found for j in range(3)})
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), repeated)
        assert got[i].base_failed == (len(words) < 50 or 2 * repeated > len(words))
    assert quality.judge(empty).count() == 0
    # A host of nothing but short texts takes its one good text with it; the other host stays.
    rows = [(i, "short", "bad") for i in range(60)] + [(100, sentence(1, 90), "bad")]
    rows += [(200 + i, sentence(i, 90), "good") for i in range(60)]
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(200, 260))


def test_near_duplicates(docs, texts, empty):
    got = by_id(near_copies.near_duplicates(docs))
    assert [got[i].component_id for i in (3, 4, 5, 6, 7)] == [3] * 5
    assert got[13].component_id == 12
    assert all(got[i].kept for i in (0, 1, 2, 3, 8, 9, 12, 17)) and got[0].n_shingles == 0
    assert near_copies.near_duplicates(empty).count() == 0


def test_surrogates_keep_form_and_identity(spark, empty):
    # Invented people and numbers.
    text = "Frau Anna Muster, anna@muster.example, +1 (212) 555-0134, 4111 1111 1111 1111, 10.1.2.3"
    rows = [(1, text, 5), (2, "mail ANNA@MUSTER.EXAMPLE or 12125550134 call +1-212-555-0134", 5), (3, None, None), (4, "clean text", 10)]
    got = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), b"k"))
    assert got[3].text is None and got[4].text == "clean text" and got[4].n_replaced == 0
    for secret in ("Anna", "muster", "0134", "1111", "10.1.2.3"):
        assert secret not in got[1].text
    email = next(w for w in got[1].text.split() if "@" in w).strip(",")
    assert email.upper() in got[2].text
    card = got[1].text.split(", ")[3]
    assert len(card) == 19 and surrogates.luhn(card.replace(" ", "")) == 0
    assert got[1].text.split()[1].endswith("na")
    assert surrogates.replace_personal_data(empty, b"k").count() == 0


# One invented value of each kind, and sparse ways to write some of them.
PERSONAL = {"email": "anna@muster.example", "secret": "hunterTwoSecret", "ip": "190.137.223.204", "iban": "BE68 5390 0754 7034",
            "phone": "+1 (826) 555-4081", "ssn": "123-45-6789", "card": "4111 1111 1111 1111", "name": "Muster"}
SPARSE = {"8.8.8.8": "ip", "4 1 1 1 1 1 1 1 1 1 1 1 1": "card", "Господин Иванов": "name", '"password": "hunterTwoSecret"': "secret",
          "'API key'\u00a0= hunterTwoSecret": "secret", "٤٤٤-٤٤-٤٤٤٤": "ssn"}


def written(kind: str) -> str:
    return {"secret": "token=", "name": "Frau "}.get(kind, "") + PERSONAL[kind]


def test_every_kind_of_personal_data_is_looked_for(spark):
    texts = {written(kind): kind for kind in surrogates.KINDS} | SPARSE
    assert {text: [kind for kind, *_ in surrogates.found_in(text)] for text in texts} == {t: [k] for t, k in texts.items()}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row.text for row in rows.where(~rows.text.rlike(surrogates.SUSPECT)).collect()] == []


def test_personal_data_side_by_side_is_kept_apart():
    kinds = {written(kind): kind for kind in surrogates.KINDS} | {"+49 30 1234 5678": "phone", "826-555-4081": "phone"}
    alone = {text: [found[:2] for found in surrogates.found_in(text)] for text in kinds}
    assert {text: [kind for kind, _ in found] for text, found in alone.items()} == {text: [kind] for text, kind in kinds.items()}
    for one in kinds:
        for other in kinds:
            assert [found[:2] for found in surrogates.found_in(f"{one} {other}")] == alone[one] + alone[other], (one, other)


def test_clashing_surrogates_are_drawn_again(spark):
    values = spark.createDataFrame([("ssn", f"{i:03}") for i in range(400)], "kind string, value string")
    new = surrogates.draw_surrogates(values, b"k").collect()
    assert len({r.new for r in new}) == 400 and not {r.new for r in new} & {r.value for r in new}


def test_languages(spark, empty):
    words = {"xx": "ba be bi bo", "yy": "kra kro kru kri"}
    draw = random.Random(6)
    text = {x: lambda n, x=x: " ".join("".join(draw.choices(words[x].split(), k=3)) for _ in range(n)) for x in words}
    rows = [(i, text["xx" if i % 2 else "yy"](60), "xx" if i % 2 else "yy") for i in range(80)]
    rows += [(100, None, "xx"), (101, "12 %", "xx"), (102, text["xx"](200) + " " + text["yy"](100), None)]
    got = by_id(language_mix.main_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(got[i].lang_pred == ("xx" if i % 2 else "yy") for i in range(80))
    assert got[100].lang_pred == got[101].lang_pred == "und"
    assert got[102].languages == ["xx", "yy"]
    assert language_mix.main_languages(empty).count() == 0


def test_toxicity(spark, empty):
    rows = [(i, sentence(i, 40) + (" vileword hateword" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = by_id(toxicity.toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic")))
    assert all(got[i].predicted == toxic for i, _, toxic in rows)
    assert by_id(toxicity.toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic").limit(0)))[0].predicted == 0
    assert toxicity.toxicity(empty, frame.select("doc_id", "toxic")).count() == 0


def test_index_search_is_exact():
    draw = random.Random(7)
    vectors = [{t: draw.random() for t in draw.sample(range(20), 4)} for _ in range(500)]
    index, sizes = toxicity.BlockMaxIndex(vectors, 20), np.ones(500, int)
    for query in vectors[:40]:
        scores = sorted((-round(sum(w * v.get(t, 0) for t, w in query.items()), 12), i) for i, v in enumerate(vectors))
        assert [i for _, i in index.search(query, sizes, 9)] == [i for _, i in scores[:9]]


def test_near_duplicates_of_a_large_group(spark):
    """Copies of one made-up text, edited to different degrees, so that many are linked only through others."""
    draw, base = random.Random(7), sentence(8, 60).split()
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(60), i % 5):
            words[at] = f"edit{draw.randrange(30)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = by_id(near_copies.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert 1 < len(set(component)) < len(texts)
    assert [got[i]["component_id"] for i in range(len(texts))] == component


def test_promising_pairs_hold_all_similar_ones(spark):
    draw = random.Random(9)
    sets = [sorted(draw.sample(range(-12, 12), draw.randint(1, 24))) for _ in range(120)]
    frame = spark.createDataFrame([(i, i % 40, s) for i, s in enumerate(sets)], "id long, component long, shingles array<long>")
    found = {tuple(row) for row in near_copies.promising_pairs(frame).collect()}
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if a % 40 != b % 40
               and 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]})}
    assert similar and similar <= found
    assert all(a < b and a % 40 != b % 40 for a, b in found)
