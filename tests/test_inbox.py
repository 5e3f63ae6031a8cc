"""Stays of posts in inboxes against a replay, action by action and post by post."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.plans import inbox


def _replay(posts, actions):
    """(follow_id, user_id, author_id, post_id, entered, by, left, by) of every stay."""
    events = sorted([(ts, 0, i, (user, author, kind)) for i, user, author, kind, ts in set(actions)]
                    + [(ts, 1, i, author) for i, author, ts in set(posts)])
    follows, held, written, stays = {}, {}, {}, []

    def leave(pair, entry, ts, why):
        stays.append((follows[pair], *pair, *entry, ts, why))

    for ts, is_post, i, what in events:
        if is_post:
            written.setdefault(what, []).append(i)
            for pair in [p for p in follows if p[1] == what]:
                held[pair].append((i, ts, "post"))
                if len(held[pair]) > 2:
                    leave(pair, held[pair].pop(0), ts, "newer_post")
            continue
        user, author, kind = what
        pair = user, author
        if kind == "follow" and user != author and pair not in follows:
            follows[pair], held[pair] = i, [(p, ts, "follow") for p in written.get(author, [])[-2:]]
        elif kind == "unfollow" and pair in follows:
            for entry in held.pop(pair):
                leave(pair, entry, ts, "unfollow")
            del follows[pair]
    for pair in follows:
        for entry in held[pair]:
            leave(pair, entry, None, None)
    return stays


def test_stays_equal_a_replay(spark):
    rng = random.Random(4)
    posts = [(i, rng.randint(1, 4), rng.randint(0, 60) * 1000) for i in range(60)]
    actions = [(i, rng.randint(1, 5), rng.randint(1, 4), rng.choice(["follow", "follow", "unfollow", "mute"]), rng.randint(0, 60) * 1000)
               for i in range(150)]
    expected = _replay(posts, actions)
    posts, actions = posts + posts[:9], actions + actions[:9]
    found = inbox.inbox_stays(spark.createDataFrame(posts, "post_id long, author_id long, ts long"),
                              spark.createDataFrame(actions, "action_id long, user_id long, author_id long, action string, ts long"))
    found = found.select("follow_id", "user_id", "author_id", "post_id", F.unix_millis("entered_at"), "entered_by", F.unix_millis("left_at"), "left_by")
    assert len(expected) > 50 and sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
