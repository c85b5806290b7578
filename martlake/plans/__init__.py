"""Multi-stage jobs: the restartable cleaning load and the warehouse build."""
