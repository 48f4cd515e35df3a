-- Distinct non-blank (name, storetype) pairs as 14 padded token ids with a mask.
WITH vocab AS (SELECT map(list(token), list(token_id)) AS m FROM token_vocab),
special AS (
  SELECT max(token_id) FILTER (WHERE token = '[PAD]') AS pad, max(token_id) FILTER (WHERE token = '[UNK]') AS unk,
         max(token_id) FILTER (WHERE token = '[CLS]') AS cls, max(token_id) FILTER (WHERE token = '[SEP]') AS sep
  FROM token_vocab
), pairs AS (
  SELECT DISTINCT name, storetype FROM labeled_stores
  WHERE name IS NOT NULL AND name <> '' AND storetype IS NOT NULL AND storetype <> ''
), tok AS (
  SELECT name, storetype,
    list_transform(regexp_extract_all(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]'),
                   lambda t: coalesce(vocab.m[t], special.unk)) AS a,
    list_transform(regexp_extract_all(translate(storetype, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]'),
                   lambda t: coalesce(vocab.m[t], special.unk)) AS b
  FROM pairs, vocab, special
), k AS (
  SELECT *, least(len(a), greatest(11 - len(b), 6)) AS ka FROM tok
), body AS (
  SELECT name, storetype,
    list_concat([special.cls], a[1:ka], [special.sep], b[1:least(len(b), 11 - ka)], [special.sep]) AS ids
  FROM k, special
)
SELECT name, storetype,
  list_concat(ids, list_transform(range(14 - len(ids)), lambda i: special.pad))::INT[] AS input_ids,
  list_concat(list_transform(range(len(ids)), lambda i: 1), list_transform(range(14 - len(ids)), lambda i: 0))::INT[] AS attention_mask
FROM body, special
