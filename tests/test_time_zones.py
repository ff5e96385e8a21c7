"""Reading times are wall-clock text: results must not move with the session time zone."""

from roadspeed.plans import reports


def test_results_ignore_session_time_zone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs = [reports.speed_change_lag, reports.stale_readings, reports.daily_region_speed,
            reports.hourly_speed_profile]

    def run():
        out = []
        for job in jobs:
            out.append(sorted(tuple(r) for r in job(spark, folder).collect()))
        late = reports.message_lateness(spark, folder).drop("publish_time", "newest_reading")
        out.append(sorted(tuple(r) for r in late.collect()))
        return out

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        in_chicago = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == in_chicago
