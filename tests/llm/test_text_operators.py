"""Operators that judge or change one text at a time, against plain versions of their rules."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyforge.llm import byte_bpe, private_data, quality, toxicity
from tallyforge.llm.jobs import rank_file
from tallyforge.llm.words import WORD_PATTERN


def test_tokens_equal_a_known_encoder_and_come_back(make_documents, odd_rows):
    rng = random.Random(9)
    parts = ["a", "the", "ing", " ", "  ", "\n", "!", "...", "é", "日", "1", "23", "'s", "==", "\x1c", " ", "🙂"]
    rows = [*odd_rows, *((1000 + k, "".join(rng.choices(parts, k=rng.randrange(30))), None) for k in range(500))]
    rows.append((2000, "ab" * 20_000, None))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.rank_lines(rank_file())), special_tokens={})
    got = make_documents(rows).select("doc_id", byte_bpe.encoded(F.col("text"), rank_file()).alias("ids"))
    got = {r.doc_id: r for r in got.select("*", byte_bpe.decoded(F.col("ids"), rank_file()).alias("text")).collect()}
    for i, text, _ in rows:
        assert got[i].ids == known.encode_ordinary(text or "") and got[i].text == (text or "")


def test_decoding_streams_whole_characters():
    codec = byte_bpe.Codec({bytes([k]): k for k in range(256)})
    ids = codec.encode("é日🙂" * 3000)
    parts = list(codec.decode(ids))
    assert len(parts) > 3 and "".join(parts) == "é日🙂" * 3000
    assert "".join(codec.decode([0xF0, 0x9F])) == "�"


def test_words_are_taken_apart_once_whatever_space_is_between_them():
    ranks = byte_bpe.read_ranks(byte_bpe.rank_lines(rank_file()))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = byte_bpe.Codec(ranks), random.Random(5)
    parts = ["harbourish", "b", " ", " ", "  ", "\n", "\t", "'s", "12", "é", "\x1c", "\x85", "\xa0", "\u3000", "日本", "!?", "\u200b", "\r\n", "x" * 90]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert codec.encode(text).tolist() == known.encode_ordinary(text)
    asked, split = [], codec.split_pieces
    codec.split_pieces = lambda part: asked.append(part) or split(part)
    codec.encode("one harbourish, two harbourish, three harbourish, one two")
    codec.encode("one harbourish, two harbourish, three harbourish, one two")
    assert asked.count(" harbourish,") == 1 and asked.count(" two") == 1


def plain_spans(text):
    """The four main kinds by their bare patterns."""
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(d[::-1])) % 10 == 0
    only = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(only(s)) <= 19 and luhn(only(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(only(s)) <= 15),
    ]
    found = [(k, m.start(), m.end()) for k, (_, pattern, good) in enumerate(rules) for m in re.finditer(pattern, text) if good(m[0])]
    return [(rules[k][0], a, b) for k, a, b in sorted(found, key=lambda s: (s[1], s[0]))]


def test_private_data_equals_bare_patterns_and_more():
    # Made up for the test: random strings of the characters that the patterns look for.
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "..", "_", "-", "+", "+1", " ", "(", ")", "4111111111111111", "5500 0055 5555 5559", "127.0.0.1", "300", "1.2", "é", "x@y.de", "12", "7"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert [s[:3] for s in private_data.find_spans(text) if s[0] != "iban"] == plain_spans(text), text
    account = "DE89 3704 0044 0532 0130 00"
    assert [s[0] for s in private_data.find_spans(f"account {account}, or {account[:-1]}1")] == ["iban"]
    near, far = (private_data.find_spans(f"{word} 10.0.0.1")[0][3] for word in ("server", "about"))
    assert near > far
    assert private_data.redact("Write to a.b@c.de or +1 (917) 555-2670 now") == "Write to [EMAIL] or [PHONE] now"


def test_account_numbers_end_where_their_country_ends_them():
    # Sample numbers from bank documentation and one made up for a country without a known length; no real accounts.
    unlisted = next(a for a in (f"ZZ{k:02} 1234 5678 9012" for k in range(2, 99)) if private_data.passes_mod_97(a.replace(" ", "")))
    for account in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", unlisted):
        for after in ("", ".", " Please pay", " BIC COBADEFFXXX", " 5 days", " 2024", " A", " GB"):
            spans = [s[1:3] for s in private_data.find_spans(f"to {account}{after}") if s[0] == "iban"]
            assert spans == [(3, 3 + len(account))], (account, after)
        assert private_data.redact(f"{account} {account}") == "[IBAN] [IBAN]"
        assert "iban" not in [s[0] for s in private_data.find_spans(f"{account}x")]


def test_long_runs_take_little_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1" * 100_000, "a@" * 100_000):
        private_data.find_spans(text)


def plain_measures(text):
    words, lines = re.findall(WORD_PATTERN, text or ""), [x for x in (text or "").split("\n") if re.search(WORD_PATTERN, x)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdict(make_documents, odd_rows):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(["harbour", "lantern", "meadow", "quiet", "river", "stone", "under", "walks"]) + rng.choice("abcdefgh") for _ in range(90))
    junk = lambda: " ".join("".join(rng.choices("#%$", k=5)) for _ in range(90))
    rows = [r for r in odd_rows if len(r[1] or "") < 20_000]
    rows += [(1000 + k, good() if k % 3 else junk(), None) for k in range(60)] + [(2000, "a b\na b\n\na b \n#", None)]
    documents = make_documents(rows).withColumn("quality", F.lit("a column of the input"))
    labels = documents.where("doc_id between 1000 and 1030 and doc_id % 3 != 1").selectExpr("doc_id", "1 as quality")
    ratios = quality.learn_from_labels(documents, labels)
    got = {r.document.doc_id: r.quality for r in quality.with_verdict(documents, ratios).collect()}
    for i, text, _ in rows:
        assert tuple(got[i])[:5] == plain_measures(text)
        assert got[i].base_failed == (got[i].n_words < 50 or 100 * got[i].n_repeat_words > 50 * got[i].n_words)
    assert all(got[1000 + k].kept == bool(k % 3) for k in range(60))
    assert quality.with_verdict(documents.limit(0), quality.learn_from_labels(documents.limit(0), labels)).collect() == []


def test_toxicity_of_held_out_and_misspelt_texts(spark):
    # Made up for the test: mild insults among invented words.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "do", "ki", "lu", "me", "no"]) for _ in range(3))
    insults = ["dunderhead", "nincompoop", "blockhead", "numbskull"]
    text = lambda toxic: " ".join(rng.choice(insults) if toxic and k % 12 == 5 else word() for k in range(60))
    labels = [k % 2 for k in range(300)]
    model = toxicity.train([text(k) for k in labels], labels)
    tests = [text(0), text(1), text(1).replace("dunderhead", "dunderhed").replace("nincompoop", "nincompooop"), None, ""]
    rows = spark.createDataFrame(list(enumerate(tests)), "k int, text string").select("k", toxicity.toxicity(F.col("text"), model).alias("p"))
    clean, toxic, misspelt, null, empty = (r.p for r in rows.orderBy("k").collect())
    assert clean < 0.5 < misspelt and toxic > 0.5 and null == empty
    assert toxicity.train(["a", "b"], [0, 0]).bias < 0 and toxicity.train([], []).bias == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_every_token_encodes_to_itself(name):
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_lines(os.path.join(os.environ["TOKENIZER_DIR"], name))))
    ranks = codec.transducer.ranks
    some = sorted(ranks)[:: 50]
    assert [codec.transducer.encode(t) for t in some] == [(ranks[t],) for t in some]


def test_neighbours_stay_apart_as_a_known_encoder_keeps_them():
    ranks = byte_bpe.read_ranks(byte_bpe.rank_lines(rank_file()))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    apart, rng = byte_bpe.Transducer(ranks), random.Random(2)
    tokens = rng.choices(sorted(ranks)[::40], k=6000)
    # Halves of tokens, which often merge, beside unrelated tokens, which seldom do.
    pairs = [(t[:k], t[k:]) for t in tokens if len(t) > 1 for k in [rng.randrange(1, len(t))] if t[:k] in ranks and t[k:] in ranks]
    pairs += list(zip(tokens, tokens[1:]))
    kept = [known._encode_single_piece(a + b) == [ranks[a], ranks[b]] for a, b in pairs]
    assert [apart._never_merge(a, b) for a, b in pairs] == kept and 100 < sum(kept) < len(kept) - 100
