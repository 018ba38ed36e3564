"""A stub for injecting a failure into a job step."""


class InjectedFailure(Exception):
    """A failure deliberately injected by a test."""


def stop(*_arguments, **_options):
    """Raise ``InjectedFailure`` regardless of the arguments."""
    raise InjectedFailure
