"""The sales jobs: cleaning, star modelling, reports, analytics and store jobs."""
