"""A key-value store in a folder, for trial runs where no server is at hand.

It has the calls that :class:`topup.sinks.key_value.KeyValueStore` makes. Every key is a file; a
transaction locks the key that it watches. All processes must see the folder, and it is far
slower than a server.
"""

from __future__ import annotations

import fcntl
import fnmatch
import json
import os
from urllib.parse import quote, unquote


class FolderClient:
    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def path(self, key: str) -> str:
        return os.path.join(self.folder, quote(key, safe=""))

    def load(self, key: str) -> dict:
        try:
            with open(self.path(key), encoding="utf-8") as f:
                return json.load(f)
        except FileNotFoundError:
            return {"type": "none", "data": {}}

    def update(self, key: str, kind: str, data: dict) -> None:
        with open(self.path(key) + "~lock", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            draft = f"{self.path(key)}~draft"
            with open(draft, "w", encoding="utf-8") as f:
                json.dump({"type": kind, "data": {**self.load(key)["data"], **data}}, f)
            os.replace(draft, self.path(key))

    def transaction(self, write, watched: str) -> None:
        with open(self.path(watched) + "~watch", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            pipe = Pipe(self)
            write(pipe)
            for command in pipe.commands:
                self.update(*command)

    def get(self, key: str) -> str | None:
        return self.load(key)["data"].get("")

    def scan_iter(self, match: str = "*"):
        for name in os.listdir(self.folder):
            if "~" not in name and fnmatch.fnmatchcase(unquote(name), match):
                yield unquote(name)

    def type(self, key: str) -> str:
        return self.load(key)["type"]

    def hgetall(self, key: str) -> dict:
        return self.load(key)["data"]

    def zrange(self, key: str, start: int, end: int, withscores: bool = False) -> list:
        rows = sorted(self.load(key)["data"].items(), key=lambda r: (r[1], r[0].encode()))
        rows = rows[start:None if end == -1 else end + 1]
        return rows if withscores else [member for member, _ in rows]


class Pipe:
    """Commands of a transaction, kept until it ends."""

    def __init__(self, client: FolderClient):
        self.get, self.commands = client.get, []

    def multi(self) -> None:
        self.commands.clear()

    def hset(self, key: str, mapping: dict) -> None:
        self.commands.append((key, "hash", mapping))

    def zadd(self, key: str, mapping: dict) -> None:
        self.commands.append((key, "zset", mapping))

    def set(self, key: str, value) -> None:
        self.commands.append((key, "string", {"": str(value)}))
