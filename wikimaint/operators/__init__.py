"""DataFrame operators shared by the jobs: link lookups, ordering, reports, graphs."""
