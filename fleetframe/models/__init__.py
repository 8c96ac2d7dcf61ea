"""Machine learning jobs on telemetry. They are called like the batch jobs in ``fleetframe.plans``."""
