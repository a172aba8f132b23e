-- Reference SQL of the incident model, written independently of the Spark code, for
-- checking it on DuckDB. The published tables are views named calls_old, calls_new,
-- outages_old, outages_new and municipality_names. Reports append their SELECT to
-- this WITH list.
WITH
conformed_calls AS (
    SELECT DatGeracaoConjuntoDados AS generated_on, NomAgente AS agent, NumCPFCNPJ AS agent_tax_id,
           CAST(NumOcorrencia AS VARCHAR) AS incident_no, IdeConjUndConsumidoras AS area_id,
           DthInicioOcorrenciaAberta AS started_at, DscCanalAtendimento AS channel,
           DthFimOcorrenciaAberta AS ended_at, DscOcorrenciaAberta AS cause_text,
           DscNumInterrupcao AS outage_ref,
           TRY_CAST(MdaPreparo AS DECIMAL(18,6)) AS prep_min,
           TRY_CAST(MdaDeslocamento AS DECIMAL(18,6)) AS travel_min,
           TRY_CAST(MdaExecucao AS DECIMAL(18,6)) AS repair_min,
           NumVeiculo AS vehicle, CodIBGE AS municipality_id, CAST(file_year AS INTEGER) AS file_year
    FROM calls_old
    UNION ALL
    SELECT DatGeracaoConjuntoDados, NomAgente, NumCnpjDistribuidora,
           CAST(CodOcorrenciaEmergencial AS VARCHAR), CodConjUnidConsumidora,
           DthIniOcorrencia, DscFormaConhecimento, DthFimOcorrencia,
           coalesce(DscFatoGeradorOrigem, '') || ';' || coalesce(DscFatoGeradorTipo, '') || ';'
             || coalesce(DscFatoGeradorCausa, '') || ';' || coalesce(DscFatoGeradorDetalhe, ''),
           DscInterrupcaoAssociada,
           TRY_CAST(NumTempoPreparacao AS DECIMAL(18,6)),
           TRY_CAST(NumTempoDeslocamento AS DECIMAL(18,6)),
           TRY_CAST(NumTempoExecucao AS DECIMAL(18,6)),
           CAST(NULL AS VARCHAR), CodMunicipioIBGE, CAST(file_year AS INTEGER)
    FROM calls_new
),
staged_calls AS (
    SELECT * FROM conformed_calls
    WHERE upper(agent) LIKE '%PERNAMBUCO%'
      AND (file_year <> 2026 OR started_at <= TIMESTAMP '2026-06-30 23:59:59')
),
conformed_outages AS (
    SELECT DatGeracaoConjuntoDados AS generated_on, IdeConjuntoUnidadeConsumidora AS area_id,
           DscConjuntoUnidadeConsumidora AS area_name, DscAlimentadorSubestacao AS feeder,
           DscSubestacaoDistribuicao AS substation, NumOrdemInterrupcao AS order_no,
           DscTipoInterrupcao AS outage_type, IdeMotivoInterrupcao AS reason_id,
           DatInicioInterrupcao AS started_at, DatFimInterrupcao AS ended_at,
           DscFatoGeradorInterrupcao AS cause_text,
           TRY_CAST(NumNivelTensao AS DECIMAL(18,6)) AS voltage,
           TRY_CAST(TRY_CAST(NumUnidadeConsumidora AS DECIMAL(38,6)) AS INTEGER) AS customers,
           TRY_CAST(TRY_CAST(NumConsumidorConjunto AS DECIMAL(38,6)) AS INTEGER) AS area_customers,
           TRY_CAST(TRY_CAST(NumAno AS DECIMAL(38,6)) AS SMALLINT) AS reported_year,
           NomAgenteRegulado AS agent, SigAgente AS agent_code, NumCPFCNPJ AS agent_tax_id,
           CAST(file_year AS INTEGER) AS file_year
    FROM outages_old
    UNION ALL
    SELECT DatGeracaoConjuntoDados, CodConjUnidadeConsumidora, DscConjuntoUnidadeConsumidora,
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
           CAST(CodOcorrencia AS VARCHAR) || '_' || CAST(CodInterrupcao AS VARCHAR),
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
           DatInicioInterrupcao, DatFimInterrupcao,
           coalesce(DscFatoGeradorOrigem, '') || ' - ' || coalesce(DscFatoGeradorTipo, '') || ' - '
             || coalesce(DscFatoGeradorCausa, '') || ' - ' || coalesce(DscFatoGeradorDetalhe, ''),
           TRY_CAST(NumNivelTensao AS DECIMAL(18,6)),
           TRY_CAST(TRY_CAST(QtdConsumidoresAfetados AS DECIMAL(38,6)) AS INTEGER),
           TRY_CAST(TRY_CAST(QtdConsumidoresAtivos AS DECIMAL(38,6)) AS INTEGER),
           TRY_CAST(TRY_CAST(AnoCompetencia AS DECIMAL(38,6)) AS SMALLINT),
           NomAgente, SigAgente, NumCNPJDistribuidora, CAST(file_year AS INTEGER)
    FROM outages_new
),
staged_outages AS (
    SELECT * FROM conformed_outages
    WHERE upper(agent) LIKE '%PERNAMBUCO%'
      AND (file_year <> 2026 OR started_at <= TIMESTAMP '2026-06-30 23:59:59')
),
municipality AS (
    SELECT municipality_id, name, 'PE' AS state FROM (
        SELECT regexp_replace(CAST(Codigo_IBGE AS VARCHAR), '^\s+|\s+$', '', 'g') AS municipality_id,
               regexp_replace(Municipio, '^\s+|\s+$', '', 'g') AS name,
               row_number() OVER (PARTITION BY regexp_replace(CAST(Codigo_IBGE AS VARCHAR), '^\s+|\s+$', '', 'g')
                                  ORDER BY line_no) AS rn
        FROM municipality_names) m
    WHERE rn = 1 AND municipality_id <> ''
    UNION ALL SELECT '0000000', 'Não identificado', NULL
),
cause_texts AS (
    SELECT cause_text,
           regexp_replace(string_split(cause_text, ' - ')[1], '^\s+|\s+$', '', 'g') AS origin,
           regexp_replace(string_split(cause_text, ' - ')[2], '^\s+|\s+$', '', 'g') AS type,
           regexp_replace(string_split(cause_text, ' - ')[3], '^\s+|\s+$', '', 'g') AS cause_group,
           regexp_replace(string_split(cause_text, ' - ')[4], '^\s+|\s+$', '', 'g') AS detail
    FROM (SELECT DISTINCT cause_text FROM staged_outages WHERE cause_text IS NOT NULL) t
),
cause AS (
    SELECT 0 AS cause_id, 'NAO IDENTIFICADA' AS origin, CAST(NULL AS VARCHAR) AS type,
           CAST(NULL AS VARCHAR) AS cause_group, CAST(NULL AS VARCHAR) AS detail
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY origin NULLS FIRST, type NULLS FIRST, cause_group NULLS FIRST,
                                   detail NULLS FIRST) AS INTEGER), origin, type, cause_group, detail
    FROM (SELECT DISTINCT origin, type, cause_group, detail FROM cause_texts) d
    WHERE NOT (origin IS NOT DISTINCT FROM 'NAO IDENTIFICADA' AND type IS NULL AND cause_group IS NULL
               AND detail IS NULL)
),
cause_text_ids AS (
    SELECT t.cause_text, c.cause_id FROM cause_texts t JOIN cause c
      ON t.origin IS NOT DISTINCT FROM c.origin AND t.type IS NOT DISTINCT FROM c.type
     AND t.cause_group IS NOT DISTINCT FROM c.cause_group AND t.detail IS NOT DISTINCT FROM c.detail
),
grid_area AS (
    SELECT area_id, name, customers FROM (
        SELECT area_id, area_name AS name, area_customers AS customers,
               row_number() OVER (PARTITION BY area_id ORDER BY started_at DESC NULLS FIRST,
                                  area_customers DESC NULLS FIRST, area_name DESC NULLS FIRST) AS rn
        FROM staged_outages WHERE area_id IS NOT NULL) g
    WHERE rn = 1
    UNION ALL SELECT '0000000', 'Não identificado', NULL
),
dedup_outages AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_no, file_year
            ORDER BY started_at NULLS LAST, area_id NULLS LAST, generated_on NULLS LAST,
                     area_name NULLS LAST, feeder NULLS LAST, substation NULLS LAST,
                     outage_type NULLS LAST, reason_id NULLS LAST, ended_at NULLS LAST,
                     cause_text NULLS LAST, voltage NULLS LAST, customers NULLS LAST,
                     area_customers NULLS LAST, reported_year NULLS LAST, agent NULLS LAST,
                     agent_code NULLS LAST, agent_tax_id NULLS LAST) AS rn
        FROM staged_outages) d
    WHERE rn = 1
),
earliest_calls AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY incident_no, file_year
            ORDER BY started_at NULLS LAST, ended_at NULLS LAST, generated_on NULLS LAST,
                     agent NULLS LAST, agent_tax_id NULLS LAST, area_id NULLS LAST, channel NULLS LAST,
                     cause_text NULLS LAST, outage_ref NULLS LAST, prep_min NULLS LAST,
                     travel_min NULLS LAST, repair_min NULLS LAST, vehicle NULLS LAST,
                     municipality_id NULLS LAST) AS rn
        FROM staged_calls) c
    WHERE rn = 1
),
linked AS (
    SELECT o.order_no, o.file_year, o.area_id, o.cause_text, o.customers, o.started_at, o.ended_at,
           split_part(o.order_no, '_', 1) AS link_key,
           c.incident_no IS NOT NULL AS matched,
           CASE WHEN c.incident_no IS NOT NULL THEN split_part(o.order_no, '_', 1) || '_' || CAST(o.file_year AS VARCHAR)
                ELSE concat_ws('_', o.order_no, CAST(o.file_year AS VARCHAR)) END AS incident_key,
           c.municipality_id AS call_municipality_id, c.started_at AS call_started_at,
           c.ended_at AS call_ended_at, c.prep_min AS call_prep_min, c.travel_min AS call_travel_min,
           c.repair_min AS call_repair_min
    FROM dedup_outages o
    LEFT JOIN earliest_calls c ON c.incident_no = split_part(o.order_no, '_', 1) AND c.file_year = o.file_year
),
real_incidents AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT incident_key, cause_text, area_id, call_municipality_id, call_started_at, call_ended_at,
               call_prep_min, call_travel_min, call_repair_min,
               row_number() OVER (PARTITION BY incident_key ORDER BY started_at NULLS LAST,
                                  order_no NULLS LAST, cause_text NULLS LAST, area_id NULLS LAST) AS rn
        FROM linked WHERE matched) r
    WHERE rn = 1
),
incident_rows AS (
    SELECT r.incident_key,
           CASE WHEN r.call_municipality_id IN (SELECT municipality_id FROM municipality)
                THEN r.call_municipality_id ELSE '0000000' END AS municipality_id,
           r.cause_text, r.area_id, r.call_started_at AS started_at, r.call_ended_at AS ended_at,
           r.call_prep_min AS prep_min, r.call_travel_min AS travel_min, r.call_repair_min AS repair_min,
           false AS is_substitute
    FROM real_incidents r
    UNION ALL
    SELECT incident_key, '0000000', cause_text, area_id, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP),
           CAST(NULL AS DECIMAL(18,6)), CAST(NULL AS DECIMAL(18,6)), CAST(NULL AS DECIMAL(18,6)), true
    FROM linked WHERE NOT matched
),
incident AS (
    SELECT i.incident_key, i.municipality_id, coalesce(t.cause_id, 0) AS cause_id,
           coalesce(i.area_id, '0000000') AS area_id, i.started_at, i.ended_at,
           i.prep_min, i.travel_min, i.repair_min,
           CAST(i.prep_min + i.travel_min + i.repair_min AS DECIMAL(18,6)) AS total_min, i.is_substitute
    FROM incident_rows i LEFT JOIN cause_text_ids t ON t.cause_text = i.cause_text
),
outage AS (
    SELECT order_no, file_year, incident_key, customers, started_at, ended_at FROM linked
),
incident_causes AS (
    SELECT i.*, c.origin, c.type, c.cause_group, c.detail FROM incident i JOIN cause c USING (cause_id)
)
