"""DataFrame -> DataFrame operators over order lines, facts and histories."""
