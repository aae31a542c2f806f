"""Order fulfilment on Spark: ship merchants' daily orders, track the labels and audit the cost."""
