"""The command-line jobs run end to end on a small made-up export."""

from __future__ import annotations

import os
import subprocess
import sys

from golden import write_export

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str) -> str:
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", *args, "--master", "local[2]"],
        capture_output=True,
        text=True,
        env=env,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_command_lines(tmp_path):
    root = str(tmp_path)
    exports = write_export(root)
    out = run("parley.plans.ingest", exports, os.path.join(root, "tables"))
    assert "events" in out and "loaded" in out

    # A made-up two-language corpus.
    corpus = os.path.join(root, "training_data")
    for language, text in (("python", "def f x\n  return x\n"), ("sql", "select x from t\n")):
        os.makedirs(os.path.join(corpus, language))
        with open(os.path.join(corpus, language, "a.txt"), "w", encoding="utf-8") as fh:
            fh.write(text)
    model = os.path.join(root, "model")
    assert "python" in run("parley.plans.classifier", corpus, model)

    report = run("parley.plans.report", os.path.join(root, "tables"), "--model", model, "--out", os.path.join(root, "report"))
    assert "authors" in report and "languages" in report

    loaded = run(
        "parley.streaming.exports",
        exports,
        os.path.join(root, "ev"),
        os.path.join(root, "q"),
        os.path.join(root, "ck"),
    )
    assert "holds 8 rows" in loaded
