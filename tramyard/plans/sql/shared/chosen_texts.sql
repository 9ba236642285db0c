-- Each text of each decoded alert, with the translation chosen for each language.
SELECT load_id, entity_pos, lang, t.field, t.texts,
       CASE WHEN len(t.texts) = 1 THEN coalesce(t.texts[1].text, '')
            ELSE [coalesce(x.text, '') FOR x IN t.texts IF x.language = lang][1] END AS chosen
FROM (SELECT load_id, entity_pos, lang, unnest([
          {'field': 'url', 'texts': e.alert.url.translation},
          {'field': 'header_text', 'texts': e.alert.header_text.translation},
          {'field': 'description_text', 'texts': e.alert.description_text.translation}]) AS t
      FROM (SELECT *, unnest(['it', 'en']) AS lang FROM {entities} WHERE feed = 'alert'))
