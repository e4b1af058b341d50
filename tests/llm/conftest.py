from hypothesis import settings

# Disable deadlines: Spark runs on the same machine, which makes per-example timings unreliable.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
