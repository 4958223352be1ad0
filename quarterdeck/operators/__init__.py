"""DataFrame -> DataFrame operators of the bank-filing workload."""
