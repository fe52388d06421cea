"""Plain-Python statements of the query rules, used as brute-force checks.

Each function takes lists of row dicts and returns a list of tuples; the tests
compare them with the Spark results.  The code follows the rules line by
line and favours clarity over speed.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from html.entities import name2codepoint

INT32 = re.compile(r"[+-]?[0-9]+")
JAVA_SPACE = " \t\n\x0b\f\r"
PAIR = re.compile(r'([^ \t\n\x0b\f\r=<"]+)="([^"]*)"')
TOKEN = re.compile(r"[^ \t\n\r\f]+")
POST_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]{1,3})")


# -- field rules -------------------------------------------------------------

def tweet(line: str) -> dict:
    f = line.split(",")
    n = len(f)
    text = "".join(f[1:n - 4]) if n >= 6 else ""
    favs_raw = f[n - 3] if n >= 6 else (f[2] if 3 <= n <= 5 else None)
    return {"handle": f[0], "text": text, "favs_raw": favs_raw, "n": n,
            "favs": int32(favs_raw)}


def int32(s):
    if s is None or not INT32.fullmatch(s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def first_field(line: str) -> str:
    return line.split(",")[0]


def location_raw(line: str):
    f = line.split(",")
    return f[-4] + f[-3] if len(f) >= 4 else None


_ESC = re.compile(r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
                  r"|\\u[0-9a-fA-F]{4}|\\.?|[^\\]+", re.S)
_CTRL = {"n": "\n", "t": "\t", "r": "\r", "f": "\f", "b": "\b"}


def unescape_backslashes(s):
    if s is None:
        return None
    out = []
    for p in _ESC.findall(s):
        if not p.startswith("\\"):
            out.append(p)
        elif len(p) == 12 and p.startswith("\\u"):
            out.append(bytes.fromhex(p[2:6] + p[8:12]).decode("utf-16-be"))
        elif len(p) == 6 and p.startswith("\\u"):
            u = int(p[2:], 16)
            out.append("\ufffd" if 0xD800 <= u <= 0xDFFF else chr(u))
        elif p == "\\u":
            return None
        elif len(p) == 2 and p[1] in _CTRL:
            out.append(_CTRL[p[1]])
        else:
            out.append(p[1:])
    return "".join(out)


def location(line: str):
    d = unescape_backslashes(location_raw(line))
    if d is None:
        return None
    d = d.replace('"', "")
    d = re.sub(r"[^A-Za-z]", " ", d).strip(" ")
    return d.replace(" ", "_")


def words(text: str, alphabet: str = "A-Za-z") -> int:
    return len(re.findall(f"[{alphabet}]+", text.replace("'", "")))


def attrs(line: str) -> dict:
    pairs = PAIR.findall(line)
    if pairs and pairs[-1][1] == "":
        pairs = pairs[:-1]
    return dict(pairs)


def post_time(raw):
    if raw is None:
        return None
    m = POST_TIME.fullmatch(raw)
    if not m:
        return None
    frac = m.group(1).ljust(3, "0")
    try:
        t = dt.datetime.strptime(raw[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int(frac) * 1000)


_REF = re.compile(r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z0-9]+;|&|[^&]+")


def unescape_html(s: str) -> str:
    out = []
    for p in _REF.findall(s):
        if p.startswith("&#x") or p.startswith("&#X"):
            cp = int(p[3:-1], 16) if p.endswith(";") and len(p) > 4 else None
        elif p.startswith("&#") and p.endswith(";"):
            cp = int(p[2:-1])
        elif p.startswith("&") and p.endswith(";") and len(p) > 2:
            name = p[1:-1]
            out.append(chr(name2codepoint[name]) if name in name2codepoint else p)
            continue
        else:
            out.append(p)
            continue
        if cp is not None and cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF:
            out.append(chr(cp))
        else:
            out.append(p)
    return "".join(out)


def clean_length(text: str) -> int:
    d = unescape_html(text.lower()).replace("'", "")
    return len(d)


# -- queries -----------------------------------------------------------------

def word_match_count(lines, word, case_sensitive=True):
    n = 0
    for r in lines:
        s = r["line"] if case_sensitive else r["line"].lower()
        n += sum(1 for t in TOKEN.findall(s) if word in t)
    return [(word, n)] if n else []


def word_frequencies(lines):
    c = Counter()
    for r in lines:
        c.update(TOKEN.findall(r["line"].lower()))
    return list(c.items())


def user_word_count(lines, handle):
    mine = [tweet(r["line"]) for r in lines
            if first_field(r["line"]).replace('"', "") == handle]
    return [(handle, sum(words(t["text"]) for t in mine))] if mine else []


def word_counts_by_user(lines):
    agg = defaultdict(lambda: [0, 0])
    for r in lines:
        t = tweet(r["line"])
        a = agg[t["handle"].replace('"', "")]
        a[0] += 1
        a[1] += words(t["text"])
    return [(h, a[0], a[1]) for h, a in agg.items()]


def tweet_word_counts(lines):
    out = []
    for r in lines:
        t = tweet(r["line"])
        out.append((r["line_no"], t["handle"], words(t["text"]), words(t["text"], "0-9A-z")))
    return out


def ingest_tweets(lines):
    out = []
    for r in lines:
        t = tweet(r["line"])
        out.append((r["line_no"], r["line"], t["handle"], t["text"], t["favs_raw"], t["favs"]))
    return out


def ingest_users(lines):
    return [(r["line_no"], r["line"], first_field(r["line"]), location_raw(r["line"]),
             location(r["line"])) for r in lines]


def user_profiles_first(users):
    best = {}
    for r in users:
        h = first_field(r["line"])
        if h == "Handle":
            continue
        if h not in best or r["line_no"] < best[h][1]:
            best[h] = (h, r["line_no"], r["line"])
    return list(best.values())


def user_locations(users):
    best = {}
    for r in users:
        h = first_field(r["line"])
        if h == "Handle":
            continue
        loc = location(r["line"])
        if loc is None:
            continue
        if h not in best or r["line_no"] < best[h][2]:
            best[h] = (h, loc, r["line_no"])
    return list(best.values())


def cohort_entries(users, needles=("GA", "Georgia")):
    return [first_field(r["line"]) for r in users if any(n in r["line"] for n in needles)]


def cohort_tweet_averages(tweets, users, distinct=False):
    entries = cohort_entries(users)
    mult = Counter(entries)
    if distinct:
        mult = {h: 1 for h in mult}
    t = w = 0
    handles = set()
    for r in tweets:
        tw = tweet(r["line"])
        k = mult.get(tw["handle"], 0)
        if k:
            t += k
            w += k * words(tw["text"], "0-9A-z")
            handles.add(tw["handle"])
    if not handles:
        return [(None, None)]
    return [(t // len(handles), w // t)]


def split_users_by_activity(tweets, users, threshold=10):
    counts = Counter()
    for r in tweets:
        t = tweet(r["line"])
        if t["handle"] in ("", "Handle") or t["text"] == "":
            continue
        counts[t["handle"]] += 1
    details = defaultdict(list)
    for r in users:
        h = first_field(r["line"])
        if h in ("", "Handle"):
            continue
        details[h].append(r["line"])
    out = []
    for h in set(counts) | set(details):
        n = counts.get(h, 0)
        d = "".join(sorted(details.get(h, []), key=lambda s: s.encode("utf-8")))
        if n > threshold:
            out.append((h, d, n, "abovetentweets"))
        elif n < threshold:
            out.append((h, d, n, "belowtentweets"))
    return out


def ranked(tweets):
    out = []
    for r in tweets:
        t = tweet(r["line"])
        if "" in (t["handle"], t["text"], t["favs_raw"]) or t["handle"] == "handle" \
                or t["text"] == "Tweet" or t["favs_raw"] == "Favs" or t["favs"] is None:
            continue
        out.append((r["line_no"], r["line"], t["handle"], t["favs"]))
    return out


def _cp(s):
    return s.encode("utf-8")


def top_favorited_tweets(tweets, users, k=10, match="contains"):
    best = {}
    for _, line, _, favs in ranked(tweets):
        if favs not in best or _cp(line) > _cp(best[favs]):
            best[favs] = line
    top = sorted(best.items(), reverse=True)[:k]
    out = []
    for favs, line in top:
        for u in users:
            h = first_field(u["line"])
            ok = (h in line) if match == "contains" else (h == first_field(line))
            if ok:
                out.append((u["line"], line, favs))
    return out


def top_favorited_tweets_all_ties(tweets, users, k=10):
    rows = ranked(tweets)
    rows.sort(key=lambda r: (-r[3], [-b for b in _cp(r[1])] + [1], r[0]))
    out = []
    for line_no, line, _, favs in rows[:k]:
        for u in users:
            if first_field(u["line"]) in line:
                out.append((u["line"], line, line_no, favs))
    return out


def _located(tweets, users):
    locs = {h: loc for h, loc, _ in user_locations(users)}
    for r in tweets:
        h = first_field(r["line"])
        if h in locs:
            yield locs[h], r, h


def tweets_by_location(tweets, users):
    bins = defaultdict(list)
    for loc, r, _ in _located(tweets, users):
        bins[loc].append(":" + re.sub(r"[^A-Za-z0-9, ]", "", r["line"]))
    return [(loc, len(p), "".join(sorted(p, key=_cp))) for loc, p in bins.items()]


def tweet_counts_by_location(tweets, users):
    n = Counter()
    u = defaultdict(set)
    for loc, _, h in _located(tweets, users):
        n[loc] += 1
        u[loc].add(h)
    return [(loc, n[loc], len(u[loc])) for loc in n]


def top_locations(tweets, users, k=5):
    best = {}
    for loc, n, _ in tweet_counts_by_location(tweets, users):
        if n not in best or _cp(loc) > _cp(best[n]):
            best[n] = loc
    return [(loc, n) for n, loc in sorted(best.items(), reverse=True)[:k]]


def top_words_by_location(tweets, users, k=3):
    c = defaultdict(Counter)
    for loc, r, _ in _located(tweets, users):
        text = tweet(r["line"])["text"].lower().replace("'", "")
        c[loc].update(re.findall("[a-z]+", text))
    out = []
    for loc, cnt in c.items():
        ranked_words = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(loc, i + 1, w, n) for i, (w, n) in enumerate(ranked_words)]
    return out


def mention_list(text):
    return re.findall(r"@([A-Za-z0-9_]+)", text)


def mention_counts(tweets, users):
    profiles = {first_field(u["line"]) for u in users}
    n = Counter()
    lines = Counter()
    for r in tweets:
        m = mention_list(tweet(r["line"])["text"])
        n.update(m)
        lines.update(set(m))
    return [(h, n[h], lines[h], h in profiles) for h in n]


def mention_edges(tweets):
    e = set()
    for r in tweets:
        t = tweet(r["line"])
        if t["handle"] == "":
            continue
        for b in mention_list(t["text"]):
            if b != t["handle"]:
                e.add((t["handle"], b))
    return e


def components(tweets):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in mention_edges(tweets):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    out = []
    for members in groups.values():
        m = min(members, key=_cp)
        out += [(x, m, len(members)) for x in members]
    return out


def pagerank(tweets, d=0.85, rounds=300):
    edges = mention_edges(tweets)
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    r = {x: 1.0 / n for x in nodes}
    for _ in range(rounds):
        dangling = sum(r[x] for x in nodes if x not in out)
        nr = {x: (1 - d) / n + d * dangling / n for x in nodes}
        for a, bs in out.items():
            for b in bs:
                nr[b] += d * r[a] / len(bs)
        r = nr
    return [(x, r[x]) for x in nodes]


def post_rows(posts):
    for r in posts:
        a = attrs(r["line"])
        yield r, a


def post_type_counts(posts):
    c = Counter()
    for _, a in post_rows(posts):
        lab = {"1": "Question", "2": "Response"}.get(a.get("PostHistoryTypeId"))
        if lab:
            c[lab] += 1
    return list(c.items())


def user_post_summary(posts, dedup=False):
    agg = {}
    seen = set()
    for r, a in post_rows(posts):
        if dedup:
            if r["line"] in seen:
                continue
            seen.add(r["line"])
        t = post_time(a.get("CreationDate"))
        if a.get("UserId") is None or a.get("Text") is None or t is None:
            continue
        s = agg.setdefault(a["UserId"], [0, t, t, 0])
        s[0] += 1
        s[1] = min(s[1], t)
        s[2] = max(s[2], t)
        s[3] += clean_length(a["Text"])
    return [(u, s[0], s[1], s[2], s[3] // s[0]) for u, s in agg.items()]


def post_clean_lengths(posts):
    return [(r["line_no"], a.get("UserId"), clean_length(a["Text"]))
            for r, a in post_rows(posts) if "Text" in a]


def post_text_unescaped(posts):
    return [(r["line_no"], a["Text"], unescape_html(a["Text"]))
            for r, a in post_rows(posts) if "Text" in a]


def daily_post_activity(posts):
    agg = {}
    for _, a in post_rows(posts):
        t = post_time(a.get("CreationDate"))
        if t is None:
            continue
        s = agg.setdefault(t.date(), [0, set(), 0, 0])
        s[0] += 1
        if a.get("UserId") is not None:
            s[1].add(a["UserId"])
        s[2] += a.get("PostHistoryTypeId") == "1"
        s[3] += a.get("PostHistoryTypeId") == "2"
    return [(d, s[0], len(s[1]), s[2], s[3]) for d, s in agg.items()]


def rejected_records(tweets, users, posts):
    out = []
    for r in tweets:
        t = tweet(r["line"])
        if t["n"] < 3:
            out.append(("tweets", r["line_no"], r["line"], "short_tweet_line"))
        raw = t["favs_raw"]
        if raw is not None and raw not in ("", "Favs") and int32(raw) is None:
            out.append(("tweets", r["line_no"], r["line"], "bad_favs"))
    for r in users:
        f = r["line"].split(",")
        if len(f) < 4:
            out.append(("users", r["line_no"], r["line"], "short_user_line"))
        elif unescape_backslashes(location_raw(r["line"])) is None:
            out.append(("users", r["line_no"], r["line"], "bad_escape"))
    for r in posts:
        line = r["line"]
        if line.lstrip("".join(chr(i) for i in range(33))).startswith("<row") \
                and not PAIR.findall(line):
            out.append(("posts", r["line_no"], line, "malformed_xml"))
        a = attrs(line)
        if "CreationDate" in a and post_time(a["CreationDate"]) is None:
            out.append(("posts", r["line_no"], line, "bad_timestamp"))
    return out


def duplicate_tweet_lines(tweets):
    agg = {}
    for r in tweets:
        s = agg.setdefault(r["line"], [0, r["line_no"], r["line_no"]])
        s[0] += 1
        s[1] = min(s[1], r["line_no"])
        s[2] = max(s[2], r["line_no"])
    return [(line, *s) for line, s in agg.items() if s[0] >= 2]


def top_users_by_favs(tweets, k=10):
    agg = defaultdict(lambda: [0, 0])
    for _, _, h, favs in ranked(tweets):
        agg[h][0] += favs
        agg[h][1] += 1
    rows = sorted(agg.items(), key=lambda kv: (-kv[1][0], _cp(kv[0])))[:k]
    return [(h, a[0], a[1]) for h, a in rows]


def handle_occurrence_pairs(tweets, users):
    first = {}
    for r in users:
        h = first_field(r["line"])
        if h in ("", "Handle"):
            continue
        if h not in first or r["line_no"] < first[h]:
            first[h] = r["line_no"]
    return [(h, no, r["line_no"]) for h, no in first.items() for r in tweets if h in r["line"]]


def hashtag_counts(tweets):
    uses = Counter()
    lines = Counter()
    authors = defaultdict(set)
    for r in tweets:
        t = tweet(r["line"])
        tags = re.findall(r"#([a-z0-9_]+)", t["text"].lower())
        uses.update(tags)
        lines.update(set(tags))
        for g in tags:
            authors[g].add(t["handle"])
    return [(g, uses[g], lines[g], len(authors[g])) for g in uses]


def mention_reciprocity(tweets):
    n = Counter()
    for r in tweets:
        t = tweet(r["line"])
        if t["handle"] == "":
            continue
        for b in mention_list(t["text"]):
            if b != t["handle"]:
                n[(t["handle"], b)] += 1
    return [(a, b, c, n[(b, a)]) for (a, b), c in n.items()
            if (b, a) in n and a.encode() < b.encode()]


def join_year_activity(tweets, users):
    first = {}
    for r in users:
        h = first_field(r["line"])
        if h in ("", "Handle"):
            continue
        if h not in first or r["line_no"] < first[h][0]:
            first[h] = (r["line_no"], r["line"])
    counts = Counter(first_field(r["line"]) for r in tweets)
    agg = defaultdict(lambda: [0, 0, 0])
    for h, (_, line) in first.items():
        raw = line.split(",")[-1]
        year = None
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            try:
                year = dt.date.fromisoformat(raw).year
            except ValueError:
                year = None
        a = agg[year]
        a[0] += 1
        if counts.get(h):
            a[1] += 1
            a[2] += counts[h]
    return [(y, a[0], a[1], a[2], a[2] // a[1] if a[1] else None) for y, a in agg.items()]


def user_activity_profile(tweets, users):
    locs = {h: loc for h, loc, _ in user_locations(users)}
    out = {h: [0, 0, []] for h in (first_field(r["line"]) for r in users) if h not in ("", "Handle")}
    for r in tweets:
        t = tweet(r["line"])
        if t["text"] and t["handle"] in out:
            a = out[t["handle"]]
            a[0] += 1
            a[1] += words(t["text"])
            a[2] += [] if t["favs"] is None else [t["favs"]]
    return [(h, locs.get(h), n, w, sum(f) if f else None, max(f, default=None))
            for h, (n, w, f) in out.items()]


def cohort_tweet_averages_by_location(tweets, users):
    handles, n, w = defaultdict(set), Counter(), Counter()
    for loc, r, h in _located(tweets, users):
        handles[loc].add(h)
        n[loc] += 1
        w[loc] += words(tweet(r["line"])["text"], "0-9A-z")
    return [(loc, len(handles[loc]), n[loc], n[loc] // len(handles[loc]), w[loc] // n[loc]) for loc in n]


def top_locations_all_ties(tweets, users, k=5):
    counts = [(loc, n) for loc, n, _ in tweet_counts_by_location(tweets, users)]
    return sorted(counts, key=lambda r: (r[1], _cp(r[0])), reverse=True)[:k]


def tweets_by_location_rows(tweets, users):
    return [(loc, r["line_no"], re.sub(r"[^A-Za-z0-9, ]", "", r["line"])) for loc, r, _ in _located(tweets, users)]


def post_type_distribution(posts, types):
    names = {str(i): (i, name) for i, name in types}
    n = Counter()
    for r, a in post_rows(posts):
        if r["line"].lstrip(JAVA_SPACE).startswith("<row") and a:
            n[names.get(a.get("PostHistoryTypeId"), (None, None))] += 1
    return [(*key, c) for key, c in n.items()]


def rejection_counts(tweets, users, posts):
    found = defaultdict(list)
    for source, line_no, _, reason in rejected_records(tweets, users, posts):
        found[source, reason].append(line_no)
    return [(*key, len(nos), min(nos)) for key, nos in found.items()]


def ingest_post_history(posts):
    return [(r["line_no"], r["line"], sorted(a.items()), a.get("PostHistoryTypeId"), a.get("UserId"), a.get("Text"),
             post_time(a.get("CreationDate"))) for r, a in post_rows(posts)]
