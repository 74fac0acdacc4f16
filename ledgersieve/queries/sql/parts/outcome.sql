-- The confusion counts c with precision, recall and their cost at 1 per false alarm and 20 per miss.
struct_insert(c, "precision" := c.tp / greatest(c.tp + c.fp, 1), recall := c.tp / greatest(c.tp + c.fn, 1),
              cost := (c.fp + 20 * c.fn)::DOUBLE)
