import random

import xxhash

from tidemark.llm import components, simhash


def components_of(count, linked):
    root = list(range(count))
    for a in range(count):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [rng.choice("alpha beta Gamma delta épsilon zeta".split()) + str(rng.randint(0, 99)) for _ in range(300)]
    texts = [None, "", " \n", "one", "one two", "One  two three", " "]
    for _ in range(60):
        words = list(base)
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = [plain_fingerprint(t) for t in texts]
    want = components_of(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = sorted(simhash.near_copies(docs).collect())
    assert [r.fingerprint % (1 << 64) for r in got] == prints
    assert [r.component_id for r in got] == want
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == sorted(set(want))
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_links_connect_the_same_fingerprints_in_crowded_blocks(spark):
    rng = random.Random(7)
    prints = {0, (1 << 64) - 1}
    for centre in (rng.getrandbits(64) for _ in range(4)):
        for _ in range(60):
            flipped = centre
            for bit in rng.sample(range(64), rng.randint(0, 3)):
                flipped ^= 1 << bit
            prints.add(flipped)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "id long, fingerprint long")
    for distance in (0, 1, 2):
        want = components_of(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
        for crowd in (1, 10, 1000):
            roots = {r.node: r.root for r in components.connected(simhash.near_links(nodes, distance, crowd)).collect()}
            assert [roots.get(i, i) for i in range(len(prints))] == want


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 4), (4, 3), (None, 1), (200, 200)]
    got = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
