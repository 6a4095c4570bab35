"""Labelled findings that every secret scan learns from, whatever its own documents hold.

All keys are made up from a fixed seed.  Secrets are random keys in the usual
alphabets and forms: bare, with a vendor's prefix, in three parts like a web
token, and at the end of a webhook's path.  Harmless runs are slugs, paths,
identifiers, dates, numbers and rules.  Both stand in the same surroundings,
so that the look of a run decides and not the words around it.
"""

from __future__ import annotations

import random
import string

WORDS = ("river stone house garden report summer market winter number travel update module result image network "
         "system window guide history music letter school valley bridge project release section station").split()
BASE62 = string.ascii_letters + string.digits
AROUND = ("{} {} {}", "{}: {}\n{}", '{} "{}" {}', "{} ({}), {}", "{}\n{}\n{}", "{} = {}; {}", "{} <{}> {}")


def texts(count: int = 500, seed: int = 11) -> list[tuple[str, bool]]:
    """``count`` texts with a secret and as many with a harmless run, in turn."""
    rng = random.Random(seed)

    def key(n: int, alphabet: str = BASE62) -> str:
        return "".join(rng.choice(alphabet) for _ in range(n - 1)) + rng.choice(string.digits)

    def words(n: int, by: str = " ") -> str:
        return by.join(rng.choice(WORDS) for _ in range(n))

    secrets = (
        lambda: key(rng.randint(18, 48)),
        lambda: key(rng.randint(18, 48), BASE62 + "+/") + rng.choice(("", "=", "==")),
        lambda: key(rng.randint(20, 40), string.ascii_uppercase + string.digits),
        lambda: key(rng.randint(20, 40), string.ascii_lowercase + string.digits),
        lambda: rng.choice(("sk_live_", "pk-", "key-", "ghp_", "pat_")) + key(rng.randint(20, 36)),
        lambda: f"/{words(rng.randint(1, 7), '/')}/{key(rng.randint(20, 36))}")
    harmless = (
        lambda: f"{words(rng.randint(3, 7), '-')}-{rng.randint(1, 2030)}",
        lambda: f"/{words(rng.randint(3, 9), '/')}/{rng.randint(1, 99999)}",
        lambda: f"{words(rng.randint(2, 5), '_')}_v{rng.randint(1, 99)}_{words(1)}",
        lambda: f"{words(1)}{''.join(w.title() for w in words(3).split())}{rng.randint(1, 99)}",
        lambda: f"20{rng.randint(10, 39)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}_{words(2, '-')}",
        lambda: key(rng.randint(16, 30), string.digits),
        lambda: rng.choice("-=_") * rng.randint(16, 40) + str(rng.randint(1, 9)))
    found = []
    for i in range(count):
        for kinds, label in ((secrets, True), (harmless, False)):
            found.append((rng.choice(AROUND).format(words(rng.randint(1, 5)), kinds[i % len(kinds)](), words(rng.randint(1, 4))), label))
    return found
