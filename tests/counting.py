"""Count how many rows of a table a job reads."""


def counted(table, read):
    """``table``, whose rows are added to the accumulator ``read`` each time they are read."""

    def rows(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return table.mapInArrow(rows, table.schema)
