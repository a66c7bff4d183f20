"""From gzip log files to stored runs and funnels, by jobs alone."""

from __future__ import annotations

import gzip

from clickfunnel.plans import file_jobs

STEPS = ["shop:view:product", "shop:click:add_to_cart"]


def log_line(user: str, time: str, token: str, session: str) -> str:
    # Made-up log fields: only user, time, token parts and session matter.
    category, action, name = token.split(":")
    return "|".join([user, "h", f"2024-04-10 {time}", name, category, action, *["x"] * 21, session])


def test_files_to_runs_to_funnels(spark, tmp_path):
    lines = [
        log_line("u1", "10:00:00", STEPS[0], "s"), log_line("u1", "10:05:00", STEPS[1], "s"),
        log_line("u2", "10:00:00", STEPS[0], "s"), log_line("u2", "12:00:00", STEPS[1], "s"), "cut short",
    ]
    for day, text in (("2024-04-10", lines), ("2024-04-20", [log_line("u3", "10:00:00", STEPS[0], "s")])):
        (tmp_path / "logs" / "raw" / day / "h").mkdir(parents=True)
        with gzip.open(tmp_path / "logs" / "raw" / day / "h" / "h.log.gz", "wt") as out:
            out.write("\n".join(text) + "\n")
    for timed, reached in ((False, (2, 2, 2)), (True, (2, 2, 1))):
        runs = str(tmp_path / f"runs-{timed}")
        run_id = file_jobs.roll_up_files(spark, str(tmp_path / "logs"), "raw/2024-04-1*/*/*.log.gz", runs, timed)
        got = file_jobs.funnel_of_run(spark, runs, run_id, STEPS, "2024-04-01", "2024-04-30", str(tmp_path / "reports"), timed)
        assert [tuple(x) for x in got.collect()] == [reached]
