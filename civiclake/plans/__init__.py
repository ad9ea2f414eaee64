"""End-to-end pipelines from landed pages to Gold. Scheduling is left to the cluster's scheduler."""
