from hypothesis import HealthCheck, settings

# Generate deterministic examples and disable timing checks so that machine load cannot affect a run.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
