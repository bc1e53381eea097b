"""Corpus operators compared with plain versions of the same rules, on made-up rows."""

import base64
import hashlib
import random
import struct
from pathlib import Path

from xxhash import xxh64_intdigest

from eventmix.llm import archives, simhash, url_lists


def test_archives_with_a_dictionary(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    pages = [(i, "u", f"<html><body class='page'><p>{' '.join(rng.choices(words, k=60))}</p></body></html>") for i in range(600)]
    pages += [(1000 + i, "u", pages[i][2]) for i in range(5)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = archives.archived_pages(spark, str(tmp_path), folder=f"{tmp_path}/warc").collect()
    files = list(Path(tmp_path, "warc").glob("*.zst"))
    assert files and all(f.read_bytes()[:4] == struct.pack("<I", archives.DICTIONARY_FRAME) for f in files)
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    expected = {
        i: (len(html), digest(html), "revisit" if i >= 1000 else "response", i - 1000 if i >= 1000 else None, None) for i, _, html in pages
    }
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.problem) for r in rows} == expected


def plain_simhash(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_values():
    rng = random.Random(4)
    texts = ["A", "É b", "One two THREE four", "x y z w x y z w x"]
    texts += [" ".join(rng.choices(["Aa", "b", "ÄC", "d", "e"], k=n)) for n in (5, 6, 50, 17000)]
    for text in texts:
        assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_simhash(text)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_captures_judged_by_replaying_the_list(spark):
    rng = random.Random(6)
    hosts = ["com", "a.com", "b.a.com", "c.com", "org", "d.org"]
    patterns = hosts + ["a.com/x", "b.a.com/x/y", "d.org/y"]
    changes = [(rng.choice(["spam", "bad"]), rng.choice(patterns), rng.choice(["add", "remove"]), rng.randrange(50)) for _ in range(120)]
    captures = [
        (i, f"http://{rng.choice(hosts[1:])}{rng.choice(['', '/', '/x', '/x/y', '/y/x', '/xx'])}", rng.randrange(60)) for i in range(300)
    ]

    def active(url: str, time: int) -> int:
        address = url.removeprefix("http://").rstrip("/")
        host = address.split("/")[0]
        state = {}
        for name, pattern, action, at in sorted(changes, key=lambda c: (c[3], c[2])):
            if at <= time:
                state[name, pattern] = action
        return sum(
            action == "add" and (f".{host}".endswith(f".{pattern}") if "/" not in pattern else f"{address}/".startswith(f"{pattern}/"))
            for (_, pattern), action in state.items()
        )

    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at long"),
        spark.createDataFrame(changes, "list_name string, pattern string, action string, changed_at long"),
    )
    assert {r.page_id: r.n_entries for r in got.collect()} == {i: active(url, time) for i, url, time in captures}
