"""cardwatch: card-payment fraud analytics as Spark DataFrame operators, jobs and streams."""
