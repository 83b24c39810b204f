"""DataFrame-to-DataFrame operators: every analytic step of the portal as a Spark plan."""
